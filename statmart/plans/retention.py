"""Publishing a mart again and again while its latest versions stay readable, so that a bad one can be undone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.plans.ingestion import EU_TREND_VINTAGES_SQL, eu_trend_vintages
from statmart.session import input_tag
from statmart.sinks.tables import kept_versions, read_version, replace_table
from statmart.sources.csv_records import stored
from statmart.sources.lake import read_extract_lines

VINTAGE_TABLE = "eu_trend_versions"
KEPT_VINTAGES = 3
VERSION_ROWS = ("vintage date, TIME_PERIOD string, TYP_TRNSCTN string, UNIT_MEASURE string, total_value double, "
                "is_current boolean")


def publish_vintages(vintages: DataFrame, table: str = VINTAGE_TABLE, keep: int = KEPT_VINTAGES) -> None:
    """Publish each ``vintage`` of a mart as a new version of ``table``, in time order; the ``keep`` latest stay.

    Publishing the latest vintage once more replaces it and gives no other up.
    """
    vintages = stored(vintages, "vintage_rows")
    dates = [r[0] for r in vintages.select("vintage").distinct().orderBy("vintage").collect()]
    for date in dates:
        replace_table(vintages.where(F.col("vintage") == date).drop("vintage"), table, label=str(date), keep=keep)


def published_vintages(spark: SparkSession, table: str = VINTAGE_TABLE) -> DataFrame:
    """All kept versions of a mart in one table, with their ``vintage`` and whether it is the current one."""
    labels = kept_versions(spark, table)
    versions = []
    for label in labels:
        rows = read_version(spark, table, label)
        versions.append(rows.select(F.lit(label).cast("date").alias("vintage"), *rows.columns,
                                    F.lit(label == labels[0]).alias("is_current")))
    return reduce(DataFrame.unionByName, versions) if versions else spark.createDataFrame([], VERSION_ROWS)


def run_mart_version_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the EU trend as it stood at the end of every month; read the kept versions in another session."""
    table = f"{VINTAGE_TABLE}_{input_tag(tables_dir)}"
    publish_vintages(eu_trend_vintages(read_extract_lines(spark, tables_dir)), table)
    return published_vintages(spark.newSession(), table)


KEPT_VINTAGES_SQL = f"""
WITH v AS ({EU_TREND_VINTAGES_SQL})
SELECT *, vintage = (SELECT max(vintage) FROM v) AS is_current FROM v
WHERE vintage IN (SELECT DISTINCT vintage FROM v ORDER BY vintage DESC LIMIT {KEPT_VINTAGES})
"""
