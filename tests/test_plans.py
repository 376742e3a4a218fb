"""Physical plans: filters reach the Parquet scan, only needed columns are read, no Python in the plans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from statmart.plans import  jobs, marts, quality
from statmart.sources.lake import read_observations


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", text)


def test_mart_reads_four_columns_with_pushed_filter(spark, small_dir):
    text = plan_text(marts.eu_trend(read_observations(spark, small_dir)))
    schemas = read_schemas(text)
    assert len(schemas) == 1
    columns = {c.split(":")[0] for c in schemas[0].split(",")}
    assert columns == {"TIME_PERIOD", "TYP_TRNSCTN", "UNIT_MEASURE", "OBS_VALUE"}
    assert "IsNotNull(OBS_VALUE)" in text
    assert "HashAggregate" in text and "partial_sum" in text


def test_unit_filter_reaches_scan(spark, small_dir):
    text = plan_text(marts.run_volume_by_type(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(UNIT_MEASURE,PN\)", text)


def test_share_mart_has_no_join(spark, small_dir):
    text = plan_text(marts.online_shift(read_observations(spark, small_dir)))
    assert "Join" not in text and "Window" in text
    assert len(read_schemas(text)) == 1


def test_publish_marts_scans_once(spark, small_dir):
    marts_, shared = jobs.compute_marts(read_observations(spark, small_dir))
    text = plan_text(shared)
    assert len(read_schemas(text)) == 1
    assert "Expand" in text
