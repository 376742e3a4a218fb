"""Hand-worked golden results on a twelve-row CSV extract, made up for the test.

The rows pin the rules: missing-value spellings (NaN, N/A, NA, null, empty),
null codes as groups, null periods or units leaving the share marts, a bare
year sorting before its halves, half-up rounding after dividing, negative
values and a zero total.
"""

from __future__ import annotations

import csv
import os

import pytest

from statmart.operators.typing import accepted_lines, type_lines
from statmart.plans import marts
from statmart.schema import EXTRACT_TEXT_COLUMNS
from statmart.sources.csv_extracts import read_csv_extracts

HEADER = ["REF_AREA", "TYP_TRNSCTN", "INTTN_CHNNL", "PYMNT_SYSTM", "UNIT_MEASURE", "TIME_PERIOD", "OBS_VALUE",
          "UNIT_MULT"]
ROWS = [
    ["DE", "CT", "WEB", "SYS_A", "PN", "2022-S1", "1", "6"],
    ["DE", "DD", "POS", "SYS_A", "PN", "2022-S1", "11", "6"],
    ["FR", "CT", "POS", "SYS_B", "PN", "2022-S1", "20", "3"],
    ["IT", "CARD", "ATM", "SYS_C", "PN", "2022-S1", "NaN", "6"],
    ["DE", "CT", "WEB", "SYS_A", "EUR", "2022-S1", "150", "6"],
    ["FR", "CT", "POS", "SYS_B", "EUR", "2022-S1", "-50", "6"],
    ["DE", "CT", "N/A", "SYS_A", "PN", "2022-S2", "23", "6"],
    ["NA", "CT", "WEB", "SYS_A", "PN", "2022-S2", "137", "6"],
    ["FR", "DD", "WEB", "SYS_B", "PN", "", "7", "6"],
    ["FR", "DD", "WEB", "SYS_B", "null", "2022-S2", "9", "6"],
    ["FR", "CT", "WEB", "SYS_B", "PN", "2022", "8", "6"],
    ["ES", "CT", "WEB", "SYS_A", "PN", "2023-S1", "0", "6"],
]


def _write(folder, name, header, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        writer = csv.writer(fh, lineterminator="\n")
        writer.writerow(header)
        writer.writerows(rows)


@pytest.fixture(scope="module")
def observations(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    header = HEADER + ["TYP_INFO", "DECIMALS"]
    _write(folder, "1.csv", header, [r + ["1", "2"] for r in ROWS])
    lines = read_csv_extracts(spark, folder)
    typed = type_lines(lines)
    assert typed.where("size(failures) > 0").count() == 0
    return accepted_lines(typed).select(*EXTRACT_TEXT_COLUMNS)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v) for v in r))


def _n(v):
    return None if v == "" else v


def _expect(keys, text):
    """Expected rows: the first ``keys`` fields are codes, the rest numbers; an empty field is null."""
    out = []
    for line in text.strip().splitlines():
        cells = [_n(c) for c in line.split(",")]
        out.append(tuple(c if i < keys or c is None else float(c) for i, c in enumerate(cells)))
    return sorted(out, key=lambda r: tuple((v is None, v) for v in r))


def test_eu_trend(observations):
    assert _rows(marts.eu_trend(observations)) == _expect(3, """
,DD,PN,7
2022,CT,PN,8
2022-S1,CT,EUR,100
2022-S1,CT,PN,21
2022-S1,DD,PN,11
2022-S2,CT,PN,160
2022-S2,DD,,9
2023-S1,CT,PN,0
""")


def test_country_map(observations):
    assert _rows(marts.country_map(observations)) == _expect(3, """
FR,,PN,7
FR,2022,PN,8
DE,2022-S1,EUR,150
DE,2022-S1,PN,12
FR,2022-S1,EUR,-50
FR,2022-S1,PN,20
,2022-S2,PN,137
DE,2022-S2,PN,23
FR,2022-S2,,9
ES,2023-S1,PN,0
""")


def test_online_shift(observations):
    assert _rows(marts.online_shift(observations)) == _expect(3, """
2022,PN,WEB,8,8,100
2022-S1,EUR,POS,-50,100,-50
2022-S1,PN,POS,31,32,96.88
2022-S1,EUR,WEB,150,100,150
2022-S1,PN,WEB,1,32,3.13
2022-S2,PN,,23,160,14.37
2022-S2,PN,WEB,137,160,85.63
2023-S1,PN,WEB,0,0,
""")


def test_system_dominance(observations):
    assert _rows(marts.system_dominance(observations)) == _expect(3, """
2022,PN,SYS_B,8,8,100
2022-S1,EUR,SYS_A,150,100,150
2022-S1,PN,SYS_A,12,32,37.5
2022-S1,EUR,SYS_B,-50,100,-50
2022-S1,PN,SYS_B,20,32,62.5
2022-S2,PN,SYS_A,160,160,100
2023-S1,PN,SYS_A,0,0,
""")


def test_volume_by_type_and_top_countries(observations):
    assert _rows(marts.volume_by_type(observations)) == _expect(2, """
,DD,7
2022,CT,8
2022-S1,CT,21
2022-S1,DD,11
2022-S2,CT,160
2023-S1,CT,0
""")
    assert [tuple(r) for r in marts.top_countries(observations).collect()] == [
        (None, 137.0), ("DE", 35.0), ("FR", 35.0), ("ES", 0.0)]


def test_shuffled_header_and_quoted_text(spark, tmp_path):
    # Made-up title holding a comma, a doubled quote and a line break.
    title = 'Cards, "contactless"\nsecond line'
    cols = list(reversed(EXTRACT_TEXT_COLUMNS))
    row = {c: "" for c in cols}
    row.update({"KEY": "K1", "TITLE": title, "REF_AREA": " DE", "OBS_VALUE": "1e3", "UNIT_MULT": "6.0",
                "TYP_INFO": "007", "DECIMALS": "2", "COMMENT_DSET": "kept"})
    _write(str(tmp_path), "42.csv", cols, [[row[c] for c in cols]])
    got = type_lines(read_csv_extracts(spark, str(tmp_path))).collect()
    assert len(got) == 1
    line = got[0]
    assert (line["extract_id"], line["line_no"]) == (42, 2)
    assert line["TITLE"] == title and line["REF_AREA"] == " DE" and line["COMMENT_DSET"] == "kept"
    assert line["OBS_VALUE"] == 1000.0 and line["UNIT_MULT"] == 6 and line["TYP_INFO"] == 7
    assert line["failures"] == []


def test_header_only_gives_empty_marts(spark, tmp_path):
    _write(str(tmp_path), "7.csv", EXTRACT_TEXT_COLUMNS, [])
    obs = accepted_lines(type_lines(read_csv_extracts(spark, str(tmp_path)))).select(*EXTRACT_TEXT_COLUMNS)
    for mart in (marts.eu_trend, marts.country_map, marts.online_shift, marts.system_dominance):
        result = mart(obs)
        assert result.count() == 0 and "total_value" in result.columns
