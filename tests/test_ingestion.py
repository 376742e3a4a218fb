"""Extract-line ingestion, validation and revisions against reference SQL."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from statmart.plans import ingestion as I
from statmart.sources.lake import read_extract_lines

CASES = [
    (I.run_cast_failure_report, I.CAST_FAILURE_REPORT_SQL),
    (I.quarantine_rows, I.QUARANTINE_ROWS_SQL),
    (I.ingest_observations, I.INGEST_OBSERVATIONS_SQL),
    (I.run_latest_observation, I.LATEST_OBSERVATION_SQL),
    (I.run_revision_history, I.REVISION_HISTORY_SQL),
    (I.run_upsert_observations, I.UPSERT_OBSERVATIONS_SQL),
    (I.run_mart_revision_diff, I.MART_REVISION_DIFF_SQL),
    (I.run_extract_reconciliation, I.EXTRACT_RECONCILIATION_SQL),
    (I.run_late_arrival_report, I.LATE_ARRIVAL_REPORT_SQL),
]


def _run(fn, spark, tables):
    if fn in (I.quarantine_rows, I.ingest_observations):
        return fn(read_extract_lines(spark, tables))
    return fn(spark, tables)


@pytest.mark.parametrize("fn, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_ingestion_query_matches_sql(spark, request, which, fn, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(_run(fn, spark, tables), tables, sql)


def test_text_rules_on_made_up_lines(spark):
    # Made-up extract lines covering each typing rule.
    from statmart.operators.typing import type_lines
    from statmart.schema import EXTRACT_TEXT_COLUMNS

    base = {c: "x" for c in EXTRACT_TEXT_COLUMNS}
    base.update({"TYP_INFO": "1", "DECIMALS": "2", "UNIT_MULT": "6", "OBS_VALUE": "1.5", "PRE_BREAK_VALUE": "",
                 "BREAKS": "", "COMMENT_TS": "", "COMPILING_ORG": "", "DISS_ORG": "", "COVERAGE": "",
                 "DATA_COMP": ""})
    variants = [
        ("OBS_VALUE", "1.234e+03", 1234.0, False),
        ("OBS_VALUE", "inf", float("inf"), False),
        ("OBS_VALUE", "-Infinity", float("-inf"), False),
        ("OBS_VALUE", "NaN", None, False),
        ("OBS_VALUE", "#N/A N/A", None, False),
        ("OBS_VALUE", "12,5", None, True),
        ("OBS_VALUE", " 12", None, True),
        ("OBS_VALUE", "12\n", None, True),
        ("UNIT_MULT", "6.0", 6, False),
        ("UNIT_MULT", "6.5", None, True),
        ("UNIT_MULT", "abc", None, True),
        ("UNIT_MULT", "NA", None, True),
        ("UNIT_MULT", "99999999999999999999", None, True),
        ("COMMENT_TS", "text", None, True),
        ("REF_AREA", "NA", None, False),
        ("REF_AREA", "na", "na", False),
        ("REF_AREA", " DE", " DE", False),
        ("KEY", "007", "007", False),
        ("COMMENT_DSET", "NULL", None, False),
    ]
    rows = []
    for i, (col, raw, _, _) in enumerate(variants):
        r = dict(base, extract_id=i, line_no=2)
        r[col] = raw
        rows.append(r)
    cols = ["extract_id", "line_no"] + EXTRACT_TEXT_COLUMNS
    schema = "extract_id bigint, line_no bigint, " + ", ".join(f"{c} string" for c in EXTRACT_TEXT_COLUMNS)
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    typed = {r["extract_id"]: r for r in type_lines(df).collect()}
    for i, (col, raw, expected, fails) in enumerate(variants):
        row = typed[i]
        assert (len(row["failures"]) > 0) == fails, (col, raw, row["failures"])
        if not fails:
            assert row[col] == expected, (col, raw, row[col])
        else:
            assert row["failures"][0]["column_name"] == col and row["failures"][0]["raw_value"] == raw


def test_max_of_earlier_matches_brute_force(spark):
    import random

    from statmart.operators.ordered import max_of_earlier

    rng = random.Random(7)
    ids = rng.sample(range(10**12, 10**12 + 10**6), 700)
    rows = [(i, rng.random() * 1000 if rng.random() > 0.1 else None) for i in ids]
    df = spark.createDataFrame(rows, "id long, v double")
    got = {r["id"]: r["m"] for r in max_of_earlier(df, "id", "v", "m", buckets=16).collect()}
    best = None
    for i, v in sorted(rows):
        assert got[i] == best
        if v is not None:
            best = v if best is None else max(best, v)
