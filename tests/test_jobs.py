"""Jobs: shared-scan marts, verified table replacement, full and incremental refresh."""

from __future__ import annotations

import pytest
from compare import normalize, assert_same_rows

from statmart.plans import jobs, marts
from statmart.plans.ingestion import UPSERT_OBSERVATIONS_SQL
from statmart.schema import OBSERVATION_NAMES
from statmart.sinks import tables as sink
from statmart.sources.lake import read_extract_lines, read_observations


def _rows(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_shared_scan_marts_equal_standalone(spark, request, which):
    tables = request.getfixturevalue(which)
    obs = read_observations(spark, tables)
    shared, agg = jobs.compute_marts(obs)
    expected = {"eu_trend": (marts.EU_TREND_SQL, ()), "country_map": (marts.COUNTRY_MAP_SQL, ()),
                "online_shift": (marts.ONLINE_SHIFT_SQL, ("share_pct",)),
                "system_dominance": (marts.SYSTEM_DOMINANCE_SQL, ("share_pct",))}
    for name, (sql, shares) in expected.items():
        assert_same_rows(shared[name], tables, sql, share_cols=shares)


def test_publish_marts_replaces_and_reports(spark, small_dir):
    report = jobs.run_publish_marts(spark, small_dir).collect()
    assert {r["mart"] for r in report} == set(jobs.MART_TABLES)
    again = {r["mart"]: r["rows_written"] for r in jobs.run_publish_marts(spark, small_dir).collect()}
    for r in report:
        assert spark.table(r["table_name"]).count() == r["rows_written"] == again[r["mart"]]


def test_failed_write_leaves_table_as_it_was(spark, small_dir, monkeypatch):
    obs = read_observations(spark, small_dir)
    sink.replace_table(marts.eu_trend(obs), "replace_probe")
    before = _rows(spark.table("replace_probe"))

    def broken(df, location, partition_by=None, reuse=False):
        raise sink.WriteVerificationError("simulated short write")

    monkeypatch.setattr(sink, "write_verified", broken)
    with pytest.raises(RuntimeError, match="after 3 attempts"):
        sink.replace_table(marts.country_map(obs), "replace_probe")
    assert _rows(spark.table("replace_probe")) == before


def test_empty_result_still_replaces(spark, small_dir):
    obs = read_observations(spark, small_dir).where("1 = 0")
    assert sink.replace_table(marts.eu_trend(obs), "empty_probe") == 0
    assert spark.table("empty_probe").columns == ["TIME_PERIOD", "TYP_TRNSCTN", "UNIT_MEASURE", "total_value"]


def test_full_refresh_rerun_is_stable(spark, small_dir):
    first = dict((r[0], r[1]) for r in jobs.run_full_refresh(spark, small_dir).collect())
    assert set(first) == {"lake_observations", "code_lists", "dash_eu_trend", "dash_country_map",
                          "dash_online_shift", "dash_system_dominance"}
    lake = _rows(spark.table("lake_observations"))
    second = dict((r[0], r[1]) for r in jobs.run_full_refresh(spark, small_dir).collect())
    assert first == second
    assert _rows(spark.table("lake_observations")) == lake
    assert spark.table("lake_observations").count() == first["lake_observations"]


def _assert_same_state(spark, db, other):
    """Same lake rows exactly; same mart rows, with sums equal up to summation order."""
    lake = _rows(spark.table(f"{db}.lake_observations").select(*OBSERVATION_NAMES))
    assert lake == _rows(spark.table(f"{other}.lake_observations").select(*OBSERVATION_NAMES))
    for table in jobs.MART_TABLES.values():
        got, want = _rows(spark.table(f"{db}.{table}")), _rows(spark.table(f"{other}.{table}"))
        assert len(got) == len(want)
        for g, w in zip(got, want):
            for a, b in zip(g, w):
                assert a == b or (isinstance(a, float) and a == pytest.approx(b, rel=1e-9, abs=0.0100001))


def test_incremental_runs_equal_one_run(spark, mid_dir, monkeypatch):
    obs = read_observations(spark, mid_dir)
    lines = read_extract_lines(spark, mid_dir)
    ids = sorted(r[0] for r in lines.select("extract_id").distinct().collect())
    first_half = lines.where(lines.extract_id.isin(ids[: len(ids) // 2]))

    one = jobs.incremental_refresh(spark, obs, lines, "inc_single")
    assert sorted(r["extract_id"] for r in one.collect()) == ids
    assert jobs.incremental_refresh(spark, obs, lines, "inc_single").count() == 0
    assert_same_rows(spark.table("inc_single.lake_observations").select(*OBSERVATION_NAMES), mid_dir,
                     UPSERT_OBSERVATIONS_SQL)

    part = jobs.incremental_refresh(spark, obs, first_half, "inc_steps")
    assert part.count() == len(ids) // 2
    # Stop the second run just before it records the handled extracts, then restart it.
    real = jobs.replace_table

    def stop_at_commit(df, table, *args, **kwargs):
        if table.endswith("handled_extracts"):
            raise KeyboardInterrupt("simulated stop")
        return real(df, table, *args, **kwargs)

    monkeypatch.setattr(jobs, "replace_table", stop_at_commit)
    with pytest.raises(KeyboardInterrupt):
        jobs.incremental_refresh(spark, obs, lines, "inc_steps")
    monkeypatch.setattr(jobs, "replace_table", real)
    rest = jobs.incremental_refresh(spark, obs, lines, "inc_steps")
    assert sorted(r["extract_id"] for r in rest.collect()) == ids[len(ids) // 2:]
    _assert_same_state(spark, "inc_steps", "inc_single")


def test_incremental_run_rewrites_only_touched_partitions(spark, small_dir):
    from pyspark.sql import functions as F

    from statmart.operators.revisions import part_name, year_part
    from statmart.operators.typing import mark_failures, rejected_extract_ids

    obs = read_observations(spark, small_dir)
    lines = read_extract_lines(spark, small_dir)
    jobs.incremental_refresh(spark, obs, lines, "inc_buckets")

    def folders(table="inc_buckets.lake_observations"):
        rows = spark.table(table).select(
            part_name(4), F.regexp_extract(F.input_file_name(), r"/(v[^/]+)/", 1).alias("v"))
        return {r[0]: r[1] for r in rows.distinct().collect()}

    before = folders()
    partials_before = folders("inc_buckets.mart_partials")
    # A made-up three-line revision extract, copied from an accepted extract under a new id.
    rejected = {r[0] for r in rejected_extract_ids(mark_failures(lines)).collect()}
    source = min(r[0] for r in lines.select("extract_id").distinct().collect() if r[0] not in rejected)
    revision = (lines.where((F.col("extract_id") == source) & F.col("line_no").between(2, 4))
                .withColumn("extract_id", F.lit(source + 10**6))
                .withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 400 DAYS")))
    touched = {r[0] for r in revision.where("TIME_PERIOD IS NOT NULL").select(year_part(4)).distinct().collect()}
    report = jobs.incremental_refresh(spark, obs, lines.unionByName(revision), "inc_buckets").collect()
    assert [(r["extract_id"], r["outcome"], r["lines"]) for r in report] == [(source + 10**6, "loaded", 3)]
    after = folders()
    assert set(after) == set(before)
    changed = {b for b in after if after[b] != before[b]}
    assert changed == touched
    partials_after = folders("inc_buckets.mart_partials")
    assert {b for b in partials_after if partials_after[b] != partials_before.get(b)} <= touched
    assert set(partials_before) - touched <= set(partials_after)
