"""Steps over long rows must not shuffle or sort more of them than they have to."""

from __future__ import annotations

import datetime

import pytest

from statmart.operators.revisions import latest_by_series, pick_latest, without_revised
from statmart.operators.typing import distinct_lines

LINE = "extract_id long, line_no long, fetched_at timestamp, KEY string, TIME_PERIOD string, TITLE string"


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString() + df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture
def landed(spark):
    # Made-up lines: line 3 of extract 1 landed twice, and so did one without an id.
    day = [datetime.datetime(2024, 1, d) for d in range(1, 5)]
    return spark.createDataFrame([
        (1, 2, day[0], "A", "2020-S1", "first"), (1, 3, day[0], "A", "2020-S2", "once"), (1, 3, day[1], "A", "2020-S2", "again"),
        (2, 2, day[2], "A", "2020-S1", "second"), (2, 3, day[2], None, "2020-S1", "no key"),
        (None, 2, day[3], "B", "2020-S1", "no id"), (None, 2, day[3], "B", "2020-S1", "no id")], LINE)


def test_only_repeated_lines_are_sorted(spark, landed):
    once = landed.where("line_no = 2 AND extract_id IS NOT NULL")
    assert "Window" not in plan_of(distinct_lines(once))
    found = sorted(r.TITLE for r in distinct_lines(landed).collect())
    assert found == ["first", "no id", "no key", "once", "second"]


def test_merging_revisions_sorts_no_long_rows(spark, landed):
    lines = distinct_lines(landed).localCheckpoint()
    latest = latest_by_series(lines).localCheckpoint()
    picked = pick_latest(lines, latest)
    assert sorted(r.TITLE for r in picked.collect()) == ["no id", "no key", "once", "second"]
    # A made-up lake with repeats, a null period and a null key, all of which stay unless revised.
    lake = spark.createDataFrame([("A", "2020-S1", 1), ("A", "2020-S1", 2), ("A", "2021-S1", 3), ("A", "2021-S1", 3),
                                  ("A", None, 4), (None, "2020-S1", 5), ("C", "2020-S1", 6)],
                                 "KEY string, TIME_PERIOD string, n int")
    kept = without_revised(lake, latest)
    assert sorted(r.n for r in kept.collect()) == [3, 3, 4, 5, 6]
    for df in (picked, kept):
        assert "ShuffledHashJoin" in plan_of(df) and "Sort" not in plan_of(df).replace("SortMerge", "Sort")


def test_repeated_observations_are_counted_without_shuffling_the_others(spark):
    from pyspark.sql import functions as F

    from statmart.plans.quality import dedupe_observations
    from statmart.schema import OBSERVATION_SCHEMA

    def row(title: str, value: float | None) -> dict:
        return {"KEY": "A", "TITLE": title, "OBS_VALUE": value}

    # Made-up rows: one comes three times, one with NaN twice, two once.
    obs = spark.createDataFrame([row("x", 1.0), row("x", 1.0), row("x", 1.0), row("y", float("nan")), row("y", float("nan")),
                                 row("y", None), row("X", 1.0)], OBSERVATION_SCHEMA)
    counted = dedupe_observations(obs)
    assert sorted((r.TITLE, r.copies) for r in counted.collect()) == [("X", 1), ("x", 3), ("y", 1), ("y", 2)]
    assert "LeftAnti" in plan_of(counted)
    assert dedupe_observations(obs.where(F.col("TITLE") == "X")).count() == 1


def test_cleaned_marts_use_more_tasks_for_more_rows(spark, monkeypatch):
    from statmart.plans import cleaned
    from statmart.schema import OBSERVATION_SCHEMA

    monkeypatch.setattr(cleaned, "ROWS_PER_TASK", 10)
    obs = spark.createDataFrame([{"KEY": str(i), "FREQ": "H", "TIME_PERIOD": "2020-S1", "UNIT_MEASURE": "PN", "OBS_VALUE": 1.0,
                                  "UNIT_MULT": 0, "TYP_TRNSCTN": "CT0"} for i in range(100)], OBSERVATION_SCHEMA)
    marts = cleaned.cleaned_marts(obs)
    assert "RepartitionByExpression [KEY" in plan_of(marts) and ", 11" in plan_of(marts)
    assert {(r.n_series, r.value) for r in marts.collect()} == {(100, 100.0)}


def test_a_new_run_moves_only_keys_to_find_the_latest_lines(spark):
    from statmart.plans import jobs
    from statmart.schema import EXTRACT_TEXT_COLUMNS, LONG_COLUMNS, OBSERVATION_SCHEMA

    # Made-up revisions of one series and of lines without a key, fetched on two days.
    rows = [(1, 2, "A", "1"), (1, 3, None, "2"), (2, 2, "A", "3"), (2, 3, None, "4")]
    cells = {c: "0" if c in LONG_COLUMNS else None for c in EXTRACT_TEXT_COLUMNS} | {"TIME_PERIOD": "2020-S1"}
    schema = "extract_id long, line_no long, fetched_at timestamp, " + ", ".join(f"{c} string" for c in EXTRACT_TEXT_COLUMNS)
    lines = spark.createDataFrame([cells | {"extract_id": extract, "line_no": line, "KEY": key, "OBS_VALUE": value,
                                            "fetched_at": datetime.datetime(2024, 1, extract)}
                                   for extract, line, key, value in rows], schema)
    lake = spark.createDataFrame([{"KEY": key, "TIME_PERIOD": "2020-S1", "OBS_VALUE": 9.0} for key in "AAB"],
                                 OBSERVATION_SCHEMA)
    assert jobs.incremental_refresh(spark, lake, lines.where("extract_id = 1"), "inc_keys").count() == 1
    assert jobs.incremental_refresh(spark, lake, lines, "inc_keys").count() == 1
    merged = spark.table("inc_keys.lake_observations").collect()
    assert sorted(((r.KEY, r.OBS_VALUE) for r in merged), key=repr) == [("A", 3.0), ("B", 9.0), (None, 4.0)]
    assert set(spark.table("inc_keys.latest_lines").columns) == {
        "KEY", "TIME_PERIOD", "fetched_at", "extract_id", "line_no", "year_part_4"}


def test_a_load_without_quarantine_stores_no_copy_of_the_lines(spark, small_dir, monkeypatch):
    from statmart.plans import ingestion
    from statmart.sources.lake import read_extract_lines

    def refuse(df, label):
        raise AssertionError(f"{label} are stored")

    lines, loaded = read_extract_lines(spark, small_dir), ingestion.ingest_observations(read_extract_lines(spark, small_dir))
    expected = loaded.select(*ingestion.EXTRACT_TEXT_COLUMNS)
    monkeypatch.setattr(ingestion, "stored", refuse)
    ingestion.load_lake(lines, "lake_alone", quarantine_table=None)
    lake = spark.table("lake_alone")
    assert lake.count() == expected.count() > 0
    assert lake.exceptAll(expected).isEmpty()
