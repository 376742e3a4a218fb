"""Published tables and streaming state as a second process on the same storage finds them."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from statmart.plans import jobs
from statmart.sinks import tables as sink
from statmart.sources.lake import read_extract_lines, read_observations

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

STEP = """
import json, sys
from statmart.plans import jobs
from statmart.session import build_session
from statmart.streaming import jobs as streams
from statmart.sinks.tables import read_published

store, tables = sys.argv[1:]
spark = build_session("local[4]", shuffle_partitions=4, extra={
    "spark.sql.warehouse.dir": store + "/warehouse", "spark.checkpoint.dir": store + "/checkpoints"})
counts = {
    "handled": jobs.run_incremental_refresh(spark, tables).count(),
    "trend": streams.run_stream_eu_trend(spark, tables).count(),
    "latest": streams.run_stream_latest_observation(spark, tables).count(),
    "days": streams.run_stream_daily_extract_counts(spark, tables).count(),
    "lines": streams.run_stream_ingest_extracts(spark, tables).count(),
}
database = "statmart_incremental_" + jobs.input_tag(tables)
counts["lake"] = read_published(spark, database + ".lake_observations").count()
counts["mart"] = read_published(spark, database + ".dash_eu_trend").count()
print(json.dumps(counts))
"""


def _process(store: str, tables: str) -> dict[str, int]:
    done = subprocess.run([sys.executable, "-c", STEP, store, tables], cwd=ROOT, capture_output=True, text=True,
                          timeout=400, check=False)
    assert done.returncode == 0, done.stderr[-3000:]
    return json.loads(done.stdout.strip().splitlines()[-1])


def test_stop_before_the_pointer_keeps_all_partitions(spark, monkeypatch):
    old = spark.range(20).withColumn("bucket", (F.col("id") % 4).cast("int"))
    sink.replace_partitions(old, "stop_probe", "bucket")

    def stop(*args, **kwargs):
        raise KeyboardInterrupt("simulated stop")

    monkeypatch.setattr(sink, "_publish", stop)
    with pytest.raises(KeyboardInterrupt):
        sink.replace_partitions(old.where("bucket < 2").limit(1), "stop_probe", "bucket")
    monkeypatch.undo()
    assert sink.read_published(spark, "stop_probe").count() == 20


def test_stop_between_pointer_and_catalog_is_made_good(spark, monkeypatch):
    old = spark.range(20).withColumn("bucket", (F.col("id") % 4).cast("int"))

    def stop(*args, **kwargs):
        raise KeyboardInterrupt("simulated stop")

    monkeypatch.setattr(sink, "_enter", stop)
    with pytest.raises(KeyboardInterrupt):
        sink.replace_partitions(old, "entry_probe", "bucket")
    monkeypatch.undo()
    assert sink.is_published(spark, "entry_probe")
    assert sink.read_published(spark, "entry_probe").count() == 20


def test_replacing_with_other_columns(spark):
    sink.replace_table(spark.range(3), "columns_probe")
    sink.replace_table(spark.range(2).withColumn("name", F.lit("a")), "columns_probe")
    assert [tuple(r) for r in sink.read_published(spark, "columns_probe").orderBy("id").collect()] == [
        (0, "a"), (1, "a")]


def test_table_of_another_owner_is_not_dropped(spark):
    spark.range(3).write.saveAsTable("owned_probe")
    with pytest.raises(ValueError, match="not published by this library"):
        sink.replace_table(spark.range(2).withColumn("name", F.lit("a")), "owned_probe")
    assert spark.table("owned_probe").count() == 3


def test_run_with_only_rejected_extracts_reports_them(spark, small_dir):
    lines = read_extract_lines(spark, small_dir)
    # A made-up landing: every line carries text where a number belongs.
    broken = lines.withColumn("OBS_VALUE", F.lit("broken"))
    for database, lake in (("inc_rejected", read_observations(spark, small_dir)),
                           ("inc_rejected_empty", read_observations(spark, small_dir).where("false"))):
        report = jobs.incremental_refresh(spark, lake, broken, database).collect()
        assert report and {r["outcome"] for r in report} == {"rejected"}
        assert sink.read_published(spark, f"{database}.lake_observations").count() == lake.count()
