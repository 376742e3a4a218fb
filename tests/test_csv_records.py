"""CSV files read in one piece and in many give the same records."""

from __future__ import annotations

import csv
import io
import random
import urllib.request
import urllib.response
from email.message import Message

import pytest
from statmart.sources.csv_extracts import read_csv_extracts

COLUMNS = ["KEY", "TITLE", "NOTE"]


def made_up_file(seed: int, rows: int) -> tuple[str, list[tuple]]:
    """CSV text and its records; fields hold quotes, commas, empty lines and line breaks, some over many lines."""
    random.seed(seed)
    parts = ["a", '"', ",", "\n", "\r", "\r\n", " ", "ü", "x" * 50, '""', "\n\n", "'", "\\", "#"]
    records = [tuple("".join(random.choices(parts, k=random.choice([0, 1, 3, 3, 40]))) for _ in COLUMNS) for _ in range(rows)]
    records = [(f"k{i}", *r[1:]) for i, r in enumerate(records)]
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows([COLUMNS, *records])
    return text.getvalue(), records


@pytest.mark.parametrize("block_bytes", ["128m", "1500b"])
def test_records_are_the_same_however_files_are_cut(spark, tmp_path, block_bytes):
    expected = []
    for name in range(4):
        text, records = made_up_file(name, 300 * name)
        (tmp_path / f"{name}.csv").write_bytes(text.encode() if name % 2 else text.encode().rstrip(b"\n"))
        expected += [(name, i, *(v or None for v in r)) for i, r in enumerate(records, 2)]
    settings = {"spark.sql.files.maxPartitionBytes": block_bytes, "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = read_csv_extracts(spark, str(tmp_path), COLUMNS)
        assert sorted(map(tuple, found.collect())) == expected
        if block_bytes == "1500b":
            assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_odd_files(spark, tmp_path):
    """Made-up files: empty, only a header, a byte order mark, empty lines, short and long records."""
    (tmp_path / "1.csv").write_text("")
    (tmp_path / "2.csv").write_text("KEY,TITLE\n")
    (tmp_path / "3.csv").write_text("﻿TITLE,KEY\n\n\nt,k\n\nonly\nt,k,more,and more\n", encoding="utf-8")
    (tmp_path / "4.csv").write_text('"KE\nY",KEY\n1,2')
    found = read_csv_extracts(spark, str(tmp_path), COLUMNS).collect()
    assert sorted(map(tuple, found), key=repr) == [(3, 2, "k", "t", None), (3, 3, None, "only", None), (3, 4, "k", "t", None),
                                                   (4, 2, "2", None, None)]
    (tmp_path / "5.csv").write_text('KEY\n"never closed\n')
    with pytest.raises(ValueError, match="5.csv"):
        read_csv_extracts(spark, str(tmp_path), COLUMNS)


class Stream(io.BytesIO):
    def seekable(self):
        return False


class MadeUpServer(urllib.request.BaseHandler):
    """Answers requests without a network, with or without byte ranges."""

    def __init__(self, body: bytes, ranges: bool):
        self.body, self.ranges = body, ranges

    def shop_open(self, request):
        wanted, headers, code = request.get_header("Range"), Message(), 200
        body = self.body
        if wanted and self.ranges:
            first, _, last = wanted.removeprefix("bytes=").partition("-")
            body, code = body[int(first):int(last) + 1 if last else None], 206
            headers["Content-Range"] = f"bytes {first}-{int(first) + len(body) - 1}/{len(self.body)}"
        return urllib.response.addinfourl(Stream(body), headers, request.full_url, code)


def test_records_are_not_shuffled_for_their_headers(spark, tmp_path):
    """However large the table of headers is, it goes to the records and not they to it."""
    for name in range(3):
        (tmp_path / f"{name}.csv").write_text(made_up_file(name, 20)[0], newline="")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "-1")
        found = read_csv_extracts(spark, str(tmp_path), COLUMNS)
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert found.count() == 60
    finally:
        spark.conf.set(key, before)
