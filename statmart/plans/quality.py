"""Data-quality reports on the observation table: repeats, conflicts, column profile, attribute drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart.functions.values import present_value
from statmart.operators.typing import MOST_SENT_IDS
from statmart.schema import DOUBLE_COLUMNS, OBSERVATION_COLUMNS, OBSERVATION_NAMES
from statmart.sources.csv_records import stored
from statmart.sources.lake import read_observations

DRIFT_ATTRIBUTES = ["REF_AREA", "TITLE", "UNIT", "UNIT_MULT", "DECIMALS"]


def dedupe_observations(obs: DataFrame) -> DataFrame:
    """Exactly repeated rows collapsed to one, with the number of copies.

    Grouping treats null as equal to null and NaN as equal to NaN. Rows are long and
    most come once. So their hashes are counted first, and only rows whose hash repeats are grouped.
    """
    digest = F.xxhash64(*OBSERVATION_NAMES)
    repeated = stored(obs.groupBy(digest.alias("digest")).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
                      .select("digest"), "repeated_rows")
    if repeated.count() <= MOST_SENT_IDS:
        repeated = F.broadcast(repeated)
    rows = obs.select(*OBSERVATION_NAMES)
    once = rows.join(repeated, digest == F.col("digest"), "left_anti")
    several = rows.join(repeated, digest == F.col("digest"), "left_semi")
    return once.withColumn("copies", F.lit(1).cast("long")).unionByName(
        several.groupBy(*OBSERVATION_NAMES).agg(F.count(F.lit(1)).alias("copies")))


def conflicting_duplicates(obs: DataFrame) -> DataFrame:
    """Series periods reported with two or more different present values.

    Rows are first counted per (KEY, TIME_PERIOD, value), which collapses
    repeats on the map side, then summarised per series period; two plain
    hash aggregations instead of a distinct aggregate.
    """
    per_value = obs.groupBy("KEY", "TIME_PERIOD", present_value("OBS_VALUE").alias("v")).agg(
        F.count(F.lit(1)).alias("n"))
    agg = per_value.groupBy("KEY", "TIME_PERIOD").agg(
        F.sum("n").alias("n_rows"),
        F.count("v").alias("n_values"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
    )
    return agg.where(F.col("n_values") >= 2)


def _comparable_text(name: str, kind: T.DataType):
    """A cell as text for exact distinct counting; null for null and NaN cells."""
    c = F.col(name)
    if isinstance(kind, T.DoubleType):
        # -0.0 and 0.0 are the same number; NaN is counted apart, not as a value.
        return F.when(~F.isnan(c), F.when(c == 0, F.lit(0.0)).otherwise(c)).cast("string")
    if isinstance(kind, T.StringType):
        return c
    return c.cast("string")


def column_profile(obs: DataFrame) -> DataFrame:
    """Per column: rows, null cells, NaN cells and distinct values.

    Null and NaN counts come from one wide aggregation. Distinct values are
    counted on a long (column, value) form whose map-side aggregation drops
    repeats before the shuffle, instead of one COUNT(DISTINCT) per column,
    which would replicate every row once per column.
    """
    counts = obs.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(n).isNull()).alias(f"null_{i}") for i, n in enumerate(OBSERVATION_NAMES)],
        *[F.count_if(F.isnan(n)).alias(f"nan_{OBSERVATION_NAMES.index(n)}") for n in DOUBLE_COLUMNS],
    )
    per_column = F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("pos"),
            F.lit(n).alias("column_name"),
            F.col(f"null_{i}").alias("n_null"),
            (F.col(f"nan_{i}") if n in DOUBLE_COLUMNS else F.lit(0).cast("bigint")).alias("n_nan"),
        )
        for i, n in enumerate(OBSERVATION_NAMES)
    ])).alias("c")
    nulls = counts.select("n_rows", per_column).select("c.pos", "c.column_name", "n_rows", "c.n_null", "c.n_nan")
    cells = obs.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), _comparable_text(n, t).alias("v"))
        for n, t in OBSERVATION_COLUMNS
    ])).alias("cell")).select("cell.column_name", "cell.v").where(F.col("v").isNotNull())
    distinct = cells.distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_distinct"))
    return nulls.join(distinct, "column_name", "left").select(
        "column_name", "n_rows", "n_null", "n_nan",
        F.coalesce(F.col("n_distinct"), F.lit(0).cast("bigint")).alias("n_distinct"),
    ).orderBy("pos")


def series_attribute_drift(obs: DataFrame) -> DataFrame:
    """Series whose descriptive attributes take two or more distinct values."""
    cells = obs.select("KEY", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in DRIFT_ATTRIBUTES
    ])).alias("cell")).select("KEY", "cell.attribute", "cell.value").where(F.col("value").isNotNull())
    distinct = cells.distinct()
    agg = distinct.groupBy("KEY", "attribute").agg(
        F.count(F.lit(1)).alias("n_values"), F.array_sort(F.collect_list("value")).alias("values"))
    return agg.where(F.col("n_values") >= 2)


def confidentiality_profile(obs: DataFrame) -> DataFrame:
    """Per reporting country and period: rows, confidential (C) and not-for-publication (N) rows,
    and the percentage of rows withheld, rounded half-up to two places."""
    conf = F.col("CONF_STATUS")
    agg = obs.groupBy("REF_AREA", "TIME_PERIOD").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(conf == "C").alias("n_confidential"),
        F.count_if(conf == "N").alias("n_not_published"),
    )
    withheld = F.col("n_confidential") + F.col("n_not_published")
    return agg.withColumn("withheld_pct", F.round(withheld / F.col("n_rows") * F.lit(100), 2))


def series_break_report(obs: DataFrame) -> DataFrame:
    """Series periods flagged as a break (OBS_STATUS 'B'): the mean present value, the mean
    pre-break value and their ratio (null when the pre-break value is missing or zero)."""
    breaks = obs.where(F.col("OBS_STATUS") == "B")
    agg = breaks.groupBy("KEY", "TIME_PERIOD").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(present_value("OBS_VALUE")).alias("value"),
        F.avg(present_value("PRE_BREAK_VALUE")).alias("pre_break_value"),
    )
    pre = F.col("pre_break_value")
    return agg.withColumn("break_ratio", F.try_divide(F.col("value"), F.when(pre != 0, pre)))


def _runner(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_observations(spark, tables_dir))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


run_dedupe_observations = _runner(dedupe_observations)
run_conflicting_duplicates = _runner(conflicting_duplicates)
run_column_profile = _runner(column_profile)
run_series_attribute_drift = _runner(series_attribute_drift)
run_confidentiality_profile = _runner(confidentiality_profile)
run_series_break_report = _runner(series_break_report)

# Reference SQL (DuckDB dialect) over a view named ``observations``.
DEDUPE_OBSERVATIONS_SQL = (
    "SELECT " + ", ".join(OBSERVATION_NAMES) + ", count(*) AS copies FROM observations GROUP BY ALL"
)

CONFLICTING_DUPLICATES_SQL = """
SELECT KEY, TIME_PERIOD, count(*) AS n_rows,
       count(DISTINCT CASE WHEN NOT isnan(OBS_VALUE) THEN OBS_VALUE END) AS n_values,
       min(CASE WHEN NOT isnan(OBS_VALUE) THEN OBS_VALUE END) AS min_value,
       max(CASE WHEN NOT isnan(OBS_VALUE) THEN OBS_VALUE END) AS max_value
FROM observations GROUP BY 1, 2
HAVING count(DISTINCT CASE WHEN NOT isnan(OBS_VALUE) THEN OBS_VALUE END) >= 2
"""

SERIES_ATTRIBUTE_DRIFT_SQL = """
WITH cells AS (
  SELECT DISTINCT KEY, attribute, value FROM (
    SELECT KEY, 'REF_AREA' AS attribute, REF_AREA AS value FROM observations UNION ALL
    SELECT KEY, 'TITLE', TITLE FROM observations UNION ALL
    SELECT KEY, 'UNIT', UNIT FROM observations UNION ALL
    SELECT KEY, 'UNIT_MULT', CAST(UNIT_MULT AS VARCHAR) FROM observations UNION ALL
    SELECT KEY, 'DECIMALS', CAST(DECIMALS AS VARCHAR) FROM observations) u
  WHERE value IS NOT NULL)
SELECT KEY, attribute, count(*) AS n_values, list_sort(list(value)) AS "values"
FROM cells GROUP BY 1, 2 HAVING count(*) >= 2
"""


def _profile_sql() -> str:
    parts = []
    for i, (name, kind) in enumerate(OBSERVATION_COLUMNS):
        is_double = isinstance(kind, T.DoubleType)
        nan = f"count(*) FILTER (WHERE isnan({name}))" if is_double else "0"
        distinct_expr = (f"count(DISTINCT CASE WHEN NOT isnan({name}) THEN {name} END)" if is_double
                         else f"count(DISTINCT {name})")
        parts.append(
            f"SELECT {i} AS pos, '{name}' AS column_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS n_null, CAST({nan} AS BIGINT) AS n_nan, "
            f"{distinct_expr} AS n_distinct FROM observations")
    return ("SELECT column_name, n_rows, n_null, n_nan, n_distinct FROM (\n"
            + "\nUNION ALL\n".join(parts) + "\n) p ORDER BY pos")


COLUMN_PROFILE_SQL = _profile_sql()

CONFIDENTIALITY_PROFILE_SQL = """
SELECT REF_AREA, TIME_PERIOD, count(*) AS n_rows,
       count(*) FILTER (WHERE CONF_STATUS = 'C') AS n_confidential,
       count(*) FILTER (WHERE CONF_STATUS = 'N') AS n_not_published,
       CAST(round(CAST(CAST((count(*) FILTER (WHERE CONF_STATUS = 'C') + count(*) FILTER (WHERE CONF_STATUS = 'N'))
                            / count(*) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS withheld_pct
FROM observations GROUP BY 1, 2
"""

SERIES_BREAK_REPORT_SQL = """
SELECT KEY, TIME_PERIOD, count(*) AS n_rows,
       avg(CASE WHEN NOT isnan(OBS_VALUE) THEN OBS_VALUE END) AS value,
       avg(CASE WHEN NOT isnan(PRE_BREAK_VALUE) THEN PRE_BREAK_VALUE END) AS pre_break_value,
       avg(CASE WHEN NOT isnan(OBS_VALUE) THEN OBS_VALUE END)
         / nullif(avg(CASE WHEN NOT isnan(PRE_BREAK_VALUE) THEN PRE_BREAK_VALUE END), 0) AS break_ratio
FROM observations WHERE OBS_STATUS = 'B' GROUP BY 1, 2
"""
