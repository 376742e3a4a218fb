"""The dashboard marts from cleaned observations.

The published marts add up whatever was reported. Here each series counts once per
period, in full units: repeats are dropped, resent values replace earlier ones, totals over
transaction types are left out, and spellings of a code that differ in case or padding are one code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.functions.values import scaled
from statmart.operators.aggregate import merge_parts, present_rows, sums_of_parts, with_parts
from statmart.sources.lake import read_observations

#: The column whose codes are the members of each mart.
MEMBERS = {"eu_trend": "TYP_TRNSCTN", "country_map": "REF_AREA", "online_shift": "INTTN_CHNNL", "system_dominance": "PYMNT_SYSTM"}
MEMBER_KEYS = ["mart", "TIME_PERIOD", "UNIT_MEASURE", "member"]
#: Observations grouped by one task, each of them once for every mart.
ROWS_PER_TASK = 100_000


def cleaned_marts(obs: DataFrame) -> DataFrame:
    """Half-yearly totals and shares (in percent, unrounded) of every mart's members, with their number of series.

    Values of one series, period and member that differ are averaged; if any was resent, only
    resent ones count. Rows without a period, unit or value are left out; a null code is a member.
    """
    codes = {c: F.upper(F.trim(c)) for c in ["UNIT_MEASURE", *MEMBERS.values()]}
    known = present_rows(obs).where("FREQ = 'H' AND TIME_PERIOD IS NOT NULL AND UNIT_MEASURE IS NOT NULL")
    rows = known.withColumns(codes).where(~F.col("TYP_TRNSCTN").eqNullSafe("TOT"))
    # All steps for a series and period run in one task, and tasks don't grow with the table.
    rows = rows.select("KEY", "TIME_PERIOD", *codes, "OBS_VALUE", "UNIT_MULT", "OBS_STATUS").repartition(
        max(obs.count() // ROWS_PER_TASK, 1) + 1, "KEY", "TIME_PERIOD")
    # Repeats go first, so that only distinct values are repeated for the four marts.
    resent = F.coalesce(F.col("OBS_STATUS") == "R", F.lit(False))
    distinct = rows.groupBy("KEY", "TIME_PERIOD", *codes, "OBS_VALUE", "UNIT_MULT").agg(F.max(resent).alias("resent"))
    members = F.explode(F.array(*[F.struct(F.lit(mart).alias("mart"), F.col(column).alias("member"))
                                  for mart, column in MEMBERS.items()]))
    values = (distinct.withColumn("of", members).select("of.mart", "TIME_PERIOD", "UNIT_MEASURE", "of.member", "KEY", "resent",
                                                        "OBS_VALUE", "UNIT_MULT")
              .groupBy(*MEMBER_KEYS, "KEY", "OBS_VALUE", "UNIT_MULT").agg(F.max("resent").alias("resent"))
              .withColumn("full_value", scaled("OBS_VALUE", "UNIT_MULT")))
    series = values.groupBy(*MEMBER_KEYS, "KEY").agg(
        F.coalesce(F.avg(F.when(F.col("resent"), F.col("full_value"))), F.avg("full_value")).alias("series_value"))
    sums = with_parts(series, "series_value").groupBy(*MEMBER_KEYS, "_range").agg(*sums_of_parts(), F.count("*").alias("n_series"))
    totals = merge_parts(sums, MEMBER_KEYS, "value", F.sum("n_series").alias("n_series"))
    whole = F.sum("value").over(Window.partitionBy("mart", "TIME_PERIOD", "UNIT_MEASURE"))
    return totals.withColumn("whole", whole).select(
        *MEMBER_KEYS, "n_series", "value", F.when(F.col("whole") != 0, F.col("value") / F.col("whole") * 100).alias("share_pct"))


def run_cleaned_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_marts(read_observations(spark, tables_dir))


CLEANED_MARTS_SQL = """
WITH o AS (
  SELECT KEY, TIME_PERIOD, upper(trim(UNIT_MEASURE)) AS UNIT_MEASURE, upper(trim(TYP_TRNSCTN)) AS t,
         upper(trim(REF_AREA)) AS r, upper(trim(INTTN_CHNNL)) AS i, upper(trim(PYMNT_SYSTM)) AS p,
         OBS_VALUE, UNIT_MULT, coalesce(OBS_STATUS = 'R', false) AS resent
  FROM observations WHERE FREQ = 'H' AND TIME_PERIOD IS NOT NULL AND UNIT_MEASURE IS NOT NULL
    AND OBS_VALUE IS NOT NULL AND NOT isnan(OBS_VALUE)),
k AS (SELECT * FROM o WHERE t IS DISTINCT FROM 'TOT'),
m AS (SELECT 'eu_trend' AS mart, t AS member, * FROM k UNION ALL SELECT 'country_map', r, * FROM k
      UNION ALL SELECT 'online_shift', i, * FROM k UNION ALL SELECT 'system_dominance', p, * FROM k),
u AS (SELECT *, bool_or(resent) OVER (PARTITION BY mart, member, KEY, TIME_PERIOD, UNIT_MEASURE) AS any_resent FROM m),
d AS (SELECT DISTINCT mart, TIME_PERIOD, UNIT_MEASURE, member, KEY, OBS_VALUE, UNIT_MULT FROM u WHERE resent = any_resent),
s AS (SELECT mart, TIME_PERIOD, UNIT_MEASURE, member, KEY, avg(OBS_VALUE * pow(10, UNIT_MULT)) AS v FROM d GROUP BY ALL),
g AS (SELECT mart, TIME_PERIOD, UNIT_MEASURE, member, count(*) AS n_series, sum(v) AS value FROM s GROUP BY ALL)
SELECT *, value / nullif(sum(value) OVER (PARTITION BY mart, TIME_PERIOD, UNIT_MEASURE), 0) * 100 AS share_pct FROM g
"""
