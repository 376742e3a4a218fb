"""End-to-end jobs: publish the dashboard marts, rebuild everything, refresh incrementally.

All writes go through :func:`statmart.sinks.tables.replace_table`, so each
table is either fully replaced or left as it was, and a rerun replaces rather
than appends.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.functions.values import share_pct
from statmart.operators.aggregate import (
    exact_totals,
    merge_parts,
    present_rows,
    sums_of_parts,
    window_total,
    with_parts,
)
from statmart.operators.revisions import (
    PAIR,
    REVISION_ORDER,
    by_series,
    latest_per_pair,
    part_name,
    pick_latest,
    without_revised,
    year_part,
)
from statmart.operators.typing import type_lines
from statmart.plans.codelists import load_codelists, read_codelist_docs
from statmart.plans.ingestion import land, load_lake
from statmart.schema import CODELIST_TABLE, LAKE_TABLE, MART_TABLES, OBSERVATION_NAMES
from statmart.session import input_tag
from statmart.sinks.tables import is_published, read_published, replace_partitions, replace_table, replace_tables
from statmart.sources.csv_records import stored
from statmart.sources.lake import read_extract_lines, read_observations

log = logging.getLogger("statmart.jobs")

# Grouping keys of each mart, and the member column of the two share marts.
MART_KEYS: dict[str, list[str]] = {
    "eu_trend": ["TIME_PERIOD", "TYP_TRNSCTN", "UNIT_MEASURE"],
    "country_map": ["REF_AREA", "TIME_PERIOD", "UNIT_MEASURE"],
    "online_shift": ["TIME_PERIOD", "UNIT_MEASURE", "INTTN_CHNNL"],
    "system_dominance": ["TIME_PERIOD", "UNIT_MEASURE", "PYMNT_SYSTM"],
}
SHARE_VALUE = {"online_shift": "channel_value", "system_dominance": "system_value"}
_ALL_KEYS = ["TIME_PERIOD", "UNIT_MEASURE", "TYP_TRNSCTN", "REF_AREA", "INTTN_CHNNL", "PYMNT_SYSTM"]


def grouping_id_of(keys: list[str]) -> int:
    """Spark's grouping_id for a grouping set over ``_ALL_KEYS``: a bit per left-out key, first key highest."""
    n = len(_ALL_KEYS)
    return sum(1 << (n - 1 - i) for i, k in enumerate(_ALL_KEYS) if k not in keys)


def mart_partials(obs: DataFrame, extra_keys: list[str] | None = None,
                  measures: dict[str, tuple[Callable[[Column | str], Column], Column]] | None = None) -> DataFrame:
    """Partial sums of all four marts in one aggregation over four grouping sets.

    One scan reads the six key columns and the measure once and shuffles only
    partial sums; ``gid`` tells the grouping sets apart (a null key inside a
    set is a real null member). ``extra_keys`` are added to every set, to keep
    separate partial sums per, say, lake partition; being in every set, they
    leave ``gid`` unchanged. ``measures`` are further minima or maxima by name, each as the
    aggregate function and its column.
    """
    extra, measures = list(extra_keys or []), measures or {}
    sets = [[*extra, "_range", *MART_KEYS[m]] for m in MART_KEYS]
    sums = with_parts(present_rows(obs), "OBS_VALUE").groupingSets(sets, *extra, "_range", *_ALL_KEYS).agg(
        *sums_of_parts(), F.grouping_id().alias("gid"),
        *[function(column).alias(name) for name, (function, column) in measures.items()])
    return merge_parts(sums, [*extra, *_ALL_KEYS, "gid"], "total_value",
                       *[function(name).alias(name) for name, (function, _) in measures.items()])


def split_marts(shared: DataFrame) -> dict[str, DataFrame]:
    """The four marts from one row per (gid, keys) of summed measures.

    The share marts add a window over the (small) aggregated parts.
    """
    marts: dict[str, DataFrame] = {}
    for name, keys in MART_KEYS.items():
        part = shared.where(F.col("gid") == grouping_id_of(keys))
        if name in SHARE_VALUE:
            value = SHARE_VALUE[name]
            part = part.where(F.col("TIME_PERIOD").isNotNull() & F.col("UNIT_MEASURE").isNotNull())
            marts[name] = part.select(
                *keys, F.col("total_value").alias(value),
                window_total("total_value", ["TIME_PERIOD", "UNIT_MEASURE"], keys[-1]).alias("total_value"),
            ).withColumn("share_pct", share_pct(value, "total_value"))
        else:
            marts[name] = part.select(*keys, "total_value")
    return marts


def compute_marts(obs: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The four marts from one scan of the lake, and the shared aggregate they are cut from.

    The caller persists the shared aggregate while it writes the marts and then releases it.
    """
    shared = mart_partials(obs)
    return split_marts(shared), shared


def marts_from_partials(partials: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The four marts from partial sums per partition: a small aggregation over the partials."""
    shared = exact_totals(partials, ["gid", *_ALL_KEYS], "total_value", "total_value")
    return split_marts(shared), shared


def _publish(marts: dict[str, DataFrame], shared: DataFrame, tables: dict[str, str]) -> list[tuple[str, str, int]]:
    shared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = replace_tables({tables[name]: df for name, df in marts.items()})
    finally:
        shared.unpersist()
    for name in marts:
        log.info("mart %s: %d rows written to %s", name, rows[tables[name]], tables[name])
    return [(name, tables[name], rows[tables[name]]) for name in marts]


def publish_marts(obs: DataFrame, tables: dict[str, str] | None = None) -> list[tuple[str, str, int]]:
    """Compute the four marts and replace their tables; returns (mart, table, rows written)."""
    marts, shared = compute_marts(obs)
    return _publish(marts, shared, tables or MART_TABLES)


def run_publish_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the four dashboard marts from the observation table; one report row per mart."""
    written = publish_marts(read_observations(spark, tables_dir))
    return spark.createDataFrame(written, "mart string, table_name string, rows_written bigint")


def full_refresh(spark: SparkSession, lines: DataFrame, docs: DataFrame) -> list[tuple[str, int]]:
    """Rebuild the lake table, the code-list table and the four marts from the fetched inputs.

    Each step replaces whole tables, so a rerun after a stop at any point
    converges to the tables of an uninterrupted run.
    """
    load_lake(lines, LAKE_TABLE, quarantine_table=None)
    lake = read_published(spark, LAKE_TABLE)
    written = [(LAKE_TABLE, lake.count()), (CODELIST_TABLE, load_codelists(docs, CODELIST_TABLE))]
    for _, table, rows in publish_marts(lake):
        written.append((table, rows))
    return written


def run_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    written = full_refresh(spark, read_extract_lines(spark, tables_dir), read_codelist_docs(spark, tables_dir))
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


# --- incremental refresh ---------------------------------------------------------------------

HANDLED_TABLE = "handled_extracts"
LATEST_TABLE = "latest_lines"
PARTIALS_TABLE = "mart_partials"


def _qualified(database: str, table: str) -> str:
    return f"{database}.{table}"


def incremental_refresh(spark: SparkSession, base_lake: DataFrame, lines: DataFrame,
                        database: str = "statmart_incremental", buckets: int = 4) -> DataFrame:
    """Handle only extracts no earlier run handled and merge their latest values into the lake.

    State lives in ``database``: the handled extracts (the commit record of
    each run), which line is the latest of each series period over all accepted
    lines handled so far, the lake and the four marts. The lake and the latest lines
    are partitioned by year and ``buckets`` hash buckets of KEY, and a run
    rewrites only the partitions its new lines touch; a later run must name the
    same number of buckets. A run writes, in order, the latest lines, the
    lake, the marts and last the handled extracts. Every step is recomputed
    from the published state and the new extracts' lines, and choosing the
    latest line is idempotent, so a run stopped anywhere and run again neither
    loses nor double-merges an extract. The new lines are landed once; which of them
    are the latest is found on their keys, before their long rows are moved.
    Returns one row per extract handled in this run: extract_id, outcome, lines.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    handled_name = _qualified(database, HANDLED_TABLE)
    latest_name = _qualified(database, LATEST_TABLE)
    lake_name = _qualified(database, LAKE_TABLE)
    partials_name = _qualified(database, PARTIALS_TABLE)
    run_id = uuid.uuid4().hex

    handled = read_published(spark, handled_name) if is_published(spark, handled_name) else None
    new_ids = lines.select("extract_id").distinct()
    if handled is not None:
        new_ids = new_ids.join(handled.select("extract_id"), "extract_id", "left_anti")
    new_ids = F.broadcast(stored(new_ids, "new_extracts"))
    landed = land(lines.join(new_ids, "extract_id", "left_semi"))
    outcomes = landed.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("lines"), F.max(F.size("failures")).alias("worst")).select(
        "extract_id",
        F.when(F.col("worst") > 0, "rejected").otherwise("loaded").alias("outcome"),
        "lines",
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if outcomes.isEmpty():
            return outcomes.select("extract_id", "outcome", "lines")
        part, in_part = part_name(buckets), year_part(buckets)
        seeded = is_published(spark, lake_name)
        if seeded and part not in read_published(spark, lake_name).columns:
            raise ValueError(f"{lake_name} was partitioned with another number of buckets than {buckets}")
        loaded = outcomes.where(F.col("outcome") == "loaded").select("extract_id")
        accepted = type_lines(landed.join(F.broadcast(loaded), "extract_id", "left_semi")).where(
            F.col("TIME_PERIOD").isNotNull()).withColumn(part, in_part)
        touched_parts = [r[0] for r in accepted.select(part).distinct().collect()]
        if touched_parts:
            in_touched = F.col(part).isin(touched_parts)
            candidates = accepted.select(*PAIR, *REVISION_ORDER, part)
            if is_published(spark, latest_name):
                earlier = read_published(spark, latest_name).where(in_touched)
                candidates = earlier.select(*candidates.columns).unionByName(candidates)
            replace_partitions(latest_per_pair(candidates, [*REVISION_ORDER, part]), latest_name, part)

            # Where an earlier extract has the latest line, the lake holds it already.
            latest = read_published(spark, latest_name).where(in_touched).join(
                F.broadcast(loaded), "extract_id", "left_semi").select(*PAIR, F.struct(*REVISION_ORDER).alias("line"))
            latest = stored(by_series(latest), "latest_by_series")
            if seeded:
                lake = read_published(spark, lake_name).where(in_touched)
            else:
                # First run: the whole seed lake is written once, already merged.
                lake = base_lake.select(*OBSERVATION_NAMES).withColumn(part, in_part)
            merged = without_revised(lake, latest, null_keys=seeded).unionByName(
                pick_latest(accepted, latest).select(*OBSERVATION_NAMES, part))
            replace_partitions(merged, lake_name, part)
        elif not seeded:
            replace_partitions(base_lake.select(*OBSERVATION_NAMES).withColumn(part, in_part), lake_name, part)

        # Mart partial sums are kept per partition; only touched partitions are summed again.
        lake_now = read_published(spark, lake_name)
        if seeded and is_published(spark, partials_name):
            if touched_parts:
                lake_now = lake_now.where(F.col(part).isin(touched_parts))
                replace_partitions(mart_partials(lake_now, [part]), partials_name, part, owned=touched_parts)
        else:
            replace_partitions(mart_partials(lake_now, [part]), partials_name, part)
        marts, shared = marts_from_partials(read_published(spark, partials_name))
        _publish(marts, shared, {m: _qualified(database, t) for m, t in MART_TABLES.items()})

        record = outcomes.withColumn("run_id", F.lit(run_id))
        if handled is not None:
            record = handled.unionByName(record)
        replace_table(record, handled_name)
    finally:
        outcomes.unpersist()
    return read_published(spark, handled_name).where(F.col("run_id") == run_id).select(
        "extract_id", "outcome", "lines")


def run_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental refresh of a lake seeded from the observation table, state kept per input folder."""
    database = f"statmart_incremental_{input_tag(tables_dir)}"
    return incremental_refresh(spark, read_observations(spark, tables_dir),
                               read_extract_lines(spark, tables_dir), database)
