"""The individual steps the marts and loads are made of, each runnable on its own.

These expose one operator at a time over the stored tables: the scan and
sinks, the text rules, the missing-value filter, the unit filter, the grouped
sum, the period total, attaching the total, the share, and the two sorts.
Writes go through the verified table replacement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.functions.text import without_null_spellings
from statmart.functions.values import share_pct
from statmart.operators.aggregate import present_rows, total_by, window_total
from statmart.operators.layout import order_along_curve
from statmart.operators.typing import distinct_lines, type_lines
from statmart.plans.codelists import INGEST_CODELISTS_SQL, read_codelist_docs
from statmart.plans.ingestion import TYPED_LINES_SQL
from statmart.plans.marts import ONLINE_SHIFT_SQL, eu_trend
from statmart.schema import EXTRACT_TEXT_COLUMNS, NULL_SPELLINGS
from statmart.sinks.tables import read_published, replace_table
from statmart.sources.codelists import flatten_entries, parse_codelist_docs
from statmart.sources.lake import read_extract_lines, read_observations

CHANNEL_PARTS = ["TIME_PERIOD", "UNIT_MEASURE", "INTTN_CHNNL"]


def replaced(df: DataFrame, table: str) -> DataFrame:
    """``df`` as read back after it replaced ``table``."""
    replace_table(df, table)
    return read_published(df.sparkSession, table)


def run_parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored observation table, read in place."""
    return read_observations(spark, tables_dir)


def run_parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the last Parquet copy of the observations; return the new one.

    Its rows lie in an order that lets filters on period, country or type skip most of the table.
    """
    ordered = order_along_curve(read_observations(spark, tables_dir), ["TIME_PERIOD", "REF_AREA", "TYP_TRNSCTN"])
    return replaced(ordered, "observations_parquet")


def run_codelist_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flat code list (column_name, code, description) as Parquet, even when empty; read it back."""
    return replaced(run_codelist_flatten(spark, tables_dir), "codelist_parquet")


def run_verified_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the observations and check the row count read back, in up to three attempts; return what was written."""
    return replaced(read_observations(spark, tables_dir), "observations_verified")


def run_table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace catalog table observations_copy with the observations; return the published table."""
    return replaced(read_observations(spark, tables_dir), "observations_copy")


def run_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct extract lines with every missing-value spelling turned into null, all fields still text."""
    lines = distinct_lines(read_extract_lines(spark, tables_dir))
    return lines.select("extract_id", "line_no", *[without_null_spellings(c).alias(c) for c in EXTRACT_TEXT_COLUMNS])


def run_typed_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct extract lines in their declared types, with the number of failing cells per line."""
    typed = type_lines(distinct_lines(read_extract_lines(spark, tables_dir)))
    return typed.select("extract_id", "line_no", *EXTRACT_TEXT_COLUMNS, F.size("failures").alias("failing_cells"))


def run_drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation rows whose measure is neither null nor NaN."""
    return present_rows(read_observations(spark, tables_dir))


def run_codelist_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per code-list entry of accepted documents: column_name, code, description."""
    flat = flatten_entries(parse_codelist_docs(read_codelist_docs(spark, tables_dir)))
    return flat.select("column_name", "code", "description")


def run_unit_filter(spark: SparkSession, tables_dir: str, unit: str = "PN") -> DataFrame:
    """Observation rows of one unit (counts by default); the filter reaches the Parquet scan."""
    return read_observations(spark, tables_dir).where(F.col("UNIT_MEASURE") == unit)


def channel_parts(obs: DataFrame) -> DataFrame:
    """Grouped sum: the measure per period, unit and channel (rows with a null period or unit left out)."""
    known = obs.where(F.col("TIME_PERIOD").isNotNull() & F.col("UNIT_MEASURE").isNotNull())
    return total_by(known, CHANNEL_PARTS, name="channel_value")


def run_grouped_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_parts(read_observations(spark, tables_dir))


def run_period_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grouped sums summed again to one total per period and unit."""
    parts = channel_parts(read_observations(spark, tables_dir))
    return total_by(parts, ["TIME_PERIOD", "UNIT_MEASURE"], "channel_value")


def attach_total(parts: DataFrame) -> DataFrame:
    """Each part with its period and unit total, by a window rather than a join back."""
    return parts.withColumn("total_value", window_total("channel_value", ["TIME_PERIOD", "UNIT_MEASURE"], "INTTN_CHNNL"))


def run_attach_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attach_total(channel_parts(read_observations(spark, tables_dir)))


def run_share_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts, totals attached, and the share of each part in percent, rounded half-up to two places."""
    with_total = attach_total(channel_parts(read_observations(spark, tables_dir)))
    return with_total.withColumn("share_pct", share_pct("channel_value", "total_value"))


def run_period_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """eu_trend sorted by period, then type, then unit, nulls first."""
    return eu_trend(read_observations(spark, tables_dir)).orderBy(
        F.col("TIME_PERIOD").asc_nulls_first(), F.col("TYP_TRNSCTN").asc_nulls_first(),
        F.col("UNIT_MEASURE").asc_nulls_first())


def run_rank_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country totals over all periods for every unit, largest first within each unit."""
    totals = total_by(read_observations(spark, tables_dir), ["UNIT_MEASURE", "REF_AREA"])
    return totals.orderBy(F.col("UNIT_MEASURE").asc_nulls_first(), F.col("total_value").desc(),
                          F.col("REF_AREA").asc_nulls_first())


# Reference SQL (DuckDB dialect) for the steps whose result SQL can state.
_PRESENT = "OBS_VALUE IS NOT NULL AND NOT isnan(OBS_VALUE)"

DROP_MISSING_SQL = f"SELECT * FROM observations WHERE {_PRESENT}"
UNIT_FILTER_SQL = "SELECT * FROM observations WHERE UNIT_MEASURE = 'PN'"
PARQUET_SCAN_SQL = "SELECT * FROM observations"
CODELIST_FLATTEN_SQL = f"SELECT column_name, code, description FROM ({INGEST_CODELISTS_SQL}) e"
TYPED_CAST_SQL = f"SELECT * EXCLUDE (fetched_at, n_fail), n_fail AS failing_cells FROM ({TYPED_LINES_SQL}) t"
_MISSING = ", ".join(f"'{spelling}'" for spelling in NULL_SPELLINGS)
NULL_TOKENS_SQL = ("SELECT DISTINCT ON (extract_id, line_no) extract_id, line_no, " + ", ".join(
    f"CASE WHEN {c} NOT IN ({_MISSING}) THEN {c} END AS {c}" for c in EXTRACT_TEXT_COLUMNS) + " FROM extract_lines")
SHARE_PCT_SQL = f"""
SELECT TIME_PERIOD, UNIT_MEASURE, INTTN_CHNNL, channel_value, total_value, share_pct FROM ({ONLINE_SHIFT_SQL}) s
"""
GROUPED_SUM_SQL = f"""
SELECT TIME_PERIOD, UNIT_MEASURE, INTTN_CHNNL, sum(OBS_VALUE) AS channel_value FROM observations
WHERE {_PRESENT} AND TIME_PERIOD IS NOT NULL AND UNIT_MEASURE IS NOT NULL GROUP BY 1, 2, 3
"""
PERIOD_TOTAL_SQL = f"""
SELECT TIME_PERIOD, UNIT_MEASURE, sum(OBS_VALUE) AS total_value FROM observations
WHERE {_PRESENT} AND TIME_PERIOD IS NOT NULL AND UNIT_MEASURE IS NOT NULL GROUP BY 1, 2
"""
ATTACH_TOTAL_SQL = f"""
SELECT *, sum(channel_value) OVER (PARTITION BY TIME_PERIOD, UNIT_MEASURE) AS total_value FROM ({GROUPED_SUM_SQL}) p
"""
PERIOD_SORT_SQL = f"""
SELECT TIME_PERIOD, TYP_TRNSCTN, UNIT_MEASURE, sum(OBS_VALUE) AS total_value FROM observations WHERE {_PRESENT}
GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
"""
RANK_DESC_SQL = f"""
SELECT UNIT_MEASURE, REF_AREA, sum(OBS_VALUE) AS total_value FROM observations WHERE {_PRESENT}
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 3 DESC, 2 NULLS FIRST
"""
