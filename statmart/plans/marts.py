"""The four dashboard marts and the two dashboard queries on top of them.

* eu_trend: total per period, transaction type and unit over all countries.
* country_map: total per reporting country, period and unit.
* online_shift: each initiation channel's total and share of the period/unit total.
* system_dominance: the same for each payment system.
* volume_by_type: the eu_trend line chart for one unit.
* top_countries: countries ranked by their total over all periods, for one unit.

Missing measures (null or NaN) are ignored, every other row counts (repeats,
zero and negative values included), codes compare exactly and a null code is
its own group. ``UNIT_MULT``, currency and status are not applied.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.operators.aggregate import share_of_total, total_by
from statmart.schema import MART_TABLES
from statmart.sinks.tables import read_published, replace_table
from statmart.sources.lake import read_observations

EU_TREND_KEYS = ["TIME_PERIOD", "TYP_TRNSCTN", "UNIT_MEASURE"]
COUNTRY_MAP_KEYS = ["REF_AREA", "TIME_PERIOD", "UNIT_MEASURE"]
SHARE_WITHIN = ["TIME_PERIOD", "UNIT_MEASURE"]


def eu_trend(obs: DataFrame) -> DataFrame:
    return total_by(obs, EU_TREND_KEYS)


def country_map(obs: DataFrame) -> DataFrame:
    return total_by(obs, COUNTRY_MAP_KEYS)


def online_shift(obs: DataFrame) -> DataFrame:
    return share_of_total(obs, SHARE_WITHIN, "INTTN_CHNNL", member_value="channel_value")


def system_dominance(obs: DataFrame) -> DataFrame:
    return share_of_total(obs, SHARE_WITHIN, "PYMNT_SYSTM", member_value="system_value")


def country_share(obs: DataFrame) -> DataFrame:
    return share_of_total(obs, SHARE_WITHIN, "REF_AREA", member_value="country_value")


def type_share(obs: DataFrame) -> DataFrame:
    return share_of_total(obs, SHARE_WITHIN, "TYP_TRNSCTN", member_value="type_value")


def volume_by_type(obs: DataFrame, unit: str = "PN") -> DataFrame:
    """eu_trend rows of one unit, without the unit column.

    The unit filter is applied before aggregating, so it reaches the Parquet scan.
    """
    rows = obs.where(F.col("UNIT_MEASURE") == unit)
    return total_by(rows, ["TIME_PERIOD", "TYP_TRNSCTN"])


def top_countries(obs: DataFrame, unit: str = "PN") -> DataFrame:
    """Countries ranked by their total over all periods for one unit, largest first, no cut-off."""
    rows = obs.where(F.col("UNIT_MEASURE") == unit)
    return total_by(rows, ["REF_AREA"]).orderBy(F.col("total_value").desc(), F.col("REF_AREA").asc_nulls_first())


def publish(mart: DataFrame, table: str) -> DataFrame:
    """Replace the mart's table, log its rows and return the table as published."""
    replace_table(mart, table)
    return read_published(mart.sparkSession, table)


def published_marts(spark: SparkSession) -> DataFrame:
    """The four published marts in one long table, with null totals and shares where a mart has none."""
    parts = []
    for mart, member, value in (("eu_trend", "TYP_TRNSCTN", "total_value"), ("country_map", "REF_AREA", "total_value"),
                                ("online_shift", "INTTN_CHNNL", "channel_value"),
                                ("system_dominance", "PYMNT_SYSTM", "system_value")):
        table = read_published(spark, MART_TABLES[mart])
        shares = [F.col(c) if "share_pct" in table.columns else F.lit(None).cast("double").alias(c)
                  for c in ("total_value", "share_pct")]
        parts.append(table.select(F.lit(mart).alias("mart"), "TIME_PERIOD", "UNIT_MEASURE",
                                  F.col(member).alias("member"), F.col(value).alias("member_value"), *shares))
    return reduce(DataFrame.unionByName, parts)


def run_eu_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(eu_trend(read_observations(spark, tables_dir)), MART_TABLES["eu_trend"])


def run_country_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(country_map(read_observations(spark, tables_dir)), MART_TABLES["country_map"])


def run_online_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(online_shift(read_observations(spark, tables_dir)), MART_TABLES["online_shift"])


def run_system_dominance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(system_dominance(read_observations(spark, tables_dir)), MART_TABLES["system_dominance"])


def run_country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_share(read_observations(spark, tables_dir))


def run_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_share(read_observations(spark, tables_dir))


def run_volume_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume_by_type(read_observations(spark, tables_dir))


def run_top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_countries(read_observations(spark, tables_dir))


# Reference SQL (DuckDB dialect) for the same results over a view named
# ``observations``; the tests compare the Spark queries with it.
EU_TREND_SQL = """
SELECT TIME_PERIOD, TYP_TRNSCTN, UNIT_MEASURE, sum(OBS_VALUE) AS total_value
FROM observations WHERE OBS_VALUE IS NOT NULL AND NOT isnan(OBS_VALUE)
GROUP BY 1, 2, 3
"""

COUNTRY_MAP_SQL = """
SELECT REF_AREA, TIME_PERIOD, UNIT_MEASURE, sum(OBS_VALUE) AS total_value
FROM observations WHERE OBS_VALUE IS NOT NULL AND NOT isnan(OBS_VALUE)
GROUP BY 1, 2, 3
"""


def _share_sql(member: str, member_value: str) -> str:
    return f"""
SELECT TIME_PERIOD, UNIT_MEASURE, {member}, {member_value}, total_value,
  CAST(round(CAST(CAST({member_value} / nullif(total_value, 0) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2)
       AS DOUBLE) AS share_pct
FROM (SELECT TIME_PERIOD, UNIT_MEASURE, {member}, {member_value},
             sum({member_value}) OVER (PARTITION BY TIME_PERIOD, UNIT_MEASURE) AS total_value
      FROM (SELECT TIME_PERIOD, UNIT_MEASURE, {member}, sum(OBS_VALUE) AS {member_value}
            FROM observations
            WHERE OBS_VALUE IS NOT NULL AND NOT isnan(OBS_VALUE)
              AND TIME_PERIOD IS NOT NULL AND UNIT_MEASURE IS NOT NULL
            GROUP BY 1, 2, 3) parts) shares
"""


ONLINE_SHIFT_SQL = _share_sql("INTTN_CHNNL", "channel_value")
SYSTEM_DOMINANCE_SQL = _share_sql("PYMNT_SYSTM", "system_value")
COUNTRY_SHARE_SQL = _share_sql("REF_AREA", "country_value")
TYPE_SHARE_SQL = _share_sql("TYP_TRNSCTN", "type_value")

PUBLISHED_MARTS_SQL = f"""
SELECT 'eu_trend' AS mart, TIME_PERIOD, UNIT_MEASURE, TYP_TRNSCTN AS member, total_value AS member_value,
       CAST(NULL AS DOUBLE) AS total_value, CAST(NULL AS DOUBLE) AS share_pct FROM ({EU_TREND_SQL}) a
UNION ALL
SELECT 'country_map', TIME_PERIOD, UNIT_MEASURE, REF_AREA, total_value, NULL, NULL FROM ({COUNTRY_MAP_SQL}) b
UNION ALL
SELECT 'online_shift', TIME_PERIOD, UNIT_MEASURE, INTTN_CHNNL, channel_value, total_value, share_pct
FROM ({ONLINE_SHIFT_SQL}) c
UNION ALL
SELECT 'system_dominance', TIME_PERIOD, UNIT_MEASURE, PYMNT_SYSTM, system_value, total_value, share_pct
FROM ({SYSTEM_DOMINANCE_SQL}) d
"""

VOLUME_BY_TYPE_SQL = """
SELECT TIME_PERIOD, TYP_TRNSCTN, sum(OBS_VALUE) AS total_value
FROM observations
WHERE OBS_VALUE IS NOT NULL AND NOT isnan(OBS_VALUE) AND UNIT_MEASURE = 'PN'
GROUP BY 1, 2
"""

TOP_COUNTRIES_SQL = """
SELECT REF_AREA, sum(OBS_VALUE) AS total_value
FROM observations
WHERE OBS_VALUE IS NOT NULL AND NOT isnan(OBS_VALUE) AND UNIT_MEASURE = 'PN'
GROUP BY 1
ORDER BY total_value DESC, REF_AREA ASC NULLS FIRST
"""
