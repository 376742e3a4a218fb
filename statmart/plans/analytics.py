"""Dashboard analytics over the observation table: shares, rankings, rollups and profiles.

Every query aggregates before it ranks, windows or joins, so the raw rows are
reduced on the map side first; the windows then run on small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.functions.values import half_year_index, is_present, scaled, share_pct
from statmart.operators.aggregate import present_rows, rank_within, share_of_total, total_by
from statmart.plans.marts import country_map, eu_trend, system_dominance, volume_by_type
from statmart.schema import PIVOT_CHANNELS
from statmart.sources.lake import read_observations

PERIOD_UNIT = ["TIME_PERIOD", "UNIT_MEASURE"]


def _period_unit_known(obs: DataFrame) -> DataFrame:
    return obs.where(F.col("TIME_PERIOD").isNotNull() & F.col("UNIT_MEASURE").isNotNull())


def system_concentration_index(obs: DataFrame) -> DataFrame:
    """Per period and unit: number of payment systems, Herfindahl index and the leading system.

    One aggregation per system, then one per period and unit; the index is
    sum(system_value^2) / total^2, which equals the sum of squared shares.
    """
    parts = total_by(_period_unit_known(obs), PERIOD_UNIT + ["PYMNT_SYSTM"], name="system_value")
    leader_order = F.struct(-F.col("system_value"), F.col("PYMNT_SYSTM").isNull(), F.col("PYMNT_SYSTM"))
    per_group = parts.groupBy(*PERIOD_UNIT).agg(
        F.count(F.lit(1)).alias("n_systems"),
        F.sum("system_value").alias("total_value"),
        F.sum(F.col("system_value") * F.col("system_value")).alias("sum_sq"),
        F.min_by(F.struct("PYMNT_SYSTM", "system_value"), leader_order).alias("top"),
    )
    total = F.col("total_value")
    return per_group.select(
        *PERIOD_UNIT,
        "n_systems",
        F.try_divide(F.col("sum_sq"), F.when(total != 0, total * total)).alias("hhi"),
        F.col("top.PYMNT_SYSTM").alias("top_system"),
        share_pct(F.col("top.system_value"), total).alias("top_share_pct"),
    )


def channel_share_pivot(obs: DataFrame) -> DataFrame:
    """online_shift as a wide table: one row per period and unit, one share column per channel.

    A single conditional aggregation over the raw rows replaces a pivot, so a
    null channel gets its own column and the table is built in one shuffle.
    """
    rows = present_rows(_period_unit_known(obs))
    ch, v = F.col("INTTN_CHNNL"), F.col("OBS_VALUE")
    sums = [F.sum(F.when(ch == c, v)).alias(f"v_{c}") for c in PIVOT_CHANNELS]
    sums.append(F.sum(F.when(ch.isNull(), v)).alias("v_NONE"))
    sums.append(F.sum(F.when(ch.isNotNull() & ~ch.isin(*PIVOT_CHANNELS), v)).alias("v_OTHER"))
    agg = rows.groupBy(*PERIOD_UNIT).agg(F.sum(v).alias("total_value"), *sums)
    names = PIVOT_CHANNELS + ["NONE", "OTHER"]
    return agg.select(
        *PERIOD_UNIT,
        "total_value",
        *[share_pct(F.col(f"v_{n}"), F.col("total_value")).alias(f"share_{n}") for n in names],
    )


def average_transaction_value(obs: DataFrame) -> DataFrame:
    """Average euro value per transaction from matching count (PN) and euro (EUR) rows."""
    keys = ["REF_AREA", "TIME_PERIOD", "TYP_TRNSCTN"]
    rows = present_rows(obs).where(F.col("UNIT_MEASURE").isin("PN", "EUR"))
    value = scaled("OBS_VALUE", "UNIT_MULT")
    unit = F.col("UNIT_MEASURE")
    agg = rows.groupBy(*keys).agg(
        F.sum(F.when(unit == "PN", value)).alias("total_count"),
        F.sum(F.when(unit == "EUR", value)).alias("total_eur"),
    )
    count = F.col("total_count")
    return agg.where(count.isNotNull() & F.col("total_eur").isNotNull()).select(
        *keys, "total_count", "total_eur",
        F.try_divide(F.col("total_eur"), F.when(count != 0, count)).alias("avg_value_eur"),
    )


def scaled_country_totals(obs: DataFrame) -> DataFrame:
    """country_map with each value multiplied by 10^UNIT_MULT before summing."""
    keys = ["REF_AREA", "TIME_PERIOD", "UNIT_MEASURE"]
    return present_rows(obs).groupBy(*keys).agg(F.sum(scaled("OBS_VALUE", "UNIT_MULT")).alias("total_scaled"))


def dimension_rollup(obs: DataFrame, unit: str = "PN") -> DataFrame:
    """Totals by country and type with country subtotals and a grand total, for one unit.

    ``grouping_id`` tells subtotal rows from real null codes.
    """
    rows = present_rows(obs.where(F.col("UNIT_MEASURE") == unit))
    agg = rows.rollup("REF_AREA", "TYP_TRNSCTN").agg(
        F.sum("OBS_VALUE").alias("total_value"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "country").otherwise("all")
    return agg.select(level.alias("level"), "REF_AREA", "TYP_TRNSCTN", "total_value")


def status_profile(obs: DataFrame) -> DataFrame:
    """Row counts, missing values and value sums by period, observation and confidentiality status."""
    present = is_present("OBS_VALUE")
    return obs.groupBy("TIME_PERIOD", "OBS_STATUS", "CONF_STATUS").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~present | F.col("OBS_VALUE").isNull()).alias("n_missing"),
        F.sum(F.when(present, F.col("OBS_VALUE"))).alias("value_sum"),
    )


def country_type_mix(obs: DataFrame, unit: str = "PN") -> DataFrame:
    """Share of each transaction type within every country and period, for one unit."""
    rows = obs.where((F.col("UNIT_MEASURE") == unit) & F.col("TIME_PERIOD").isNotNull())
    return share_of_total(rows, ["REF_AREA", "TIME_PERIOD"], "TYP_TRNSCTN", member_value="type_value",
                          total="country_value", required=[])


def moving_average_by_type(obs: DataFrame, unit: str = "PN", span: int = 3) -> DataFrame:
    """Trailing average over the last ``span`` reported periods of each transaction type."""
    totals = volume_by_type(obs, unit).where(F.col("TIME_PERIOD").isNotNull())
    trailing = Window.partitionBy("TYP_TRNSCTN").orderBy("TIME_PERIOD").rowsBetween(-(span - 1), 0)
    return totals.select("TIME_PERIOD", "TYP_TRNSCTN", "total_value",
                         F.avg("total_value").over(trailing).alias("moving_avg"))


def system_share_change(obs: DataFrame) -> DataFrame:
    """Change of each payment system's share against its previous reported period."""
    shares = system_dominance(obs)
    previous = Window.partitionBy("UNIT_MEASURE", "PYMNT_SYSTM").orderBy("TIME_PERIOD")
    prev = F.lag("share_pct").over(previous)
    return shares.select("TIME_PERIOD", "UNIT_MEASURE", "PYMNT_SYSTM", "share_pct",
                         prev.alias("prev_share_pct")).withColumn(
        "change_pp", F.col("share_pct") - F.col("prev_share_pct"))


def reporting_coverage(obs: DataFrame) -> DataFrame:
    """Distinct reporting countries and series per period and transaction type."""
    rows = present_rows(obs).where(F.col("TIME_PERIOD").isNotNull())
    return rows.groupBy("TIME_PERIOD", "TYP_TRNSCTN").agg(
        F.count_distinct("REF_AREA").alias("n_countries"),
        F.count_distinct("KEY").alias("n_series"),
    )


def _country_period_totals(obs: DataFrame, unit: str) -> DataFrame:
    rows = obs.where((F.col("UNIT_MEASURE") == unit) & F.col("TIME_PERIOD").isNotNull())
    return total_by(rows, ["TIME_PERIOD", "REF_AREA"])


def country_rank_per_period(obs: DataFrame, unit: str = "PN") -> DataFrame:
    """Rank of each country by its total within every period; ties share a rank."""
    return rank_within(_country_period_totals(obs, unit), ["TIME_PERIOD"], F.col("total_value").desc())


def top_countries_per_period(obs: DataFrame, unit: str = "PN", k: int = 5) -> DataFrame:
    """Countries ranked k or better in each period; ties at the boundary are kept.

    A rank filter over a window lets Spark cut each period's candidates to k
    before the window is evaluated.
    """
    return country_rank_per_period(obs, unit).where(F.col("rank") <= k)


def cumulative_country_totals(obs: DataFrame, unit: str = "PN") -> DataFrame:
    """Running total of each country's measure over periods in text order."""
    totals = _country_period_totals(obs, unit)
    running = Window.partitionBy("REF_AREA").orderBy("TIME_PERIOD").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return totals.select("REF_AREA", "TIME_PERIOD", "total_value",
                         F.sum("total_value").over(running).alias("cumulative_value"))


def approx_distinct_series(obs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct series per country and period.

    Uses a mergeable HLL sketch (partial sketches per partition, merged after
    the shuffle). Small groups stay in the sketch's exact coupon mode, and
    lgConfigK=14 keeps the relative standard error of large groups near 0.8%.
    """
    return present_rows(obs).groupBy("REF_AREA", "TIME_PERIOD").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("KEY", lg_config_k)).alias("n_series"))


def approx_value_quantiles(obs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile per transaction type and unit (rank error <= n/accuracy)."""
    q = F.percentile_approx("OBS_VALUE", [0.5, 0.9], accuracy)
    agg = present_rows(obs).groupBy("TYP_TRNSCTN", "UNIT_MEASURE").agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("q"))
    return agg.select("TYP_TRNSCTN", "UNIT_MEASURE", "n_values",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def mart_consistency_check(obs: DataFrame) -> DataFrame:
    """Whether the type-level and country-level marts add up to the same totals per period and unit."""
    by_type = eu_trend(obs).groupBy(*PERIOD_UNIT).agg(F.sum("total_value").alias("type_total"))
    by_country = country_map(obs).groupBy(*PERIOD_UNIT).agg(F.sum("total_value").alias("country_total"))
    t, c = by_type.alias("t"), by_country.alias("c")
    cond = (F.col("t.TIME_PERIOD").eqNullSafe(F.col("c.TIME_PERIOD"))
            & F.col("t.UNIT_MEASURE").eqNullSafe(F.col("c.UNIT_MEASURE")))
    joined = t.join(c, cond, "full")
    a, b = F.col("type_total"), F.col("country_total")
    consistent = F.coalesce(
        F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)) + F.lit(1e-9), F.lit(False))
    return joined.select(
        F.coalesce("t.TIME_PERIOD", "c.TIME_PERIOD").alias("TIME_PERIOD"),
        F.coalesce("t.UNIT_MEASURE", "c.UNIT_MEASURE").alias("UNIT_MEASURE"),
        a.alias("type_total"), b.alias("country_total"), consistent.alias("consistent"))


def total_vs_parts(obs: DataFrame) -> DataFrame:
    """Reported totals (type TOT) against the sum of the individual transaction types."""
    keys = ["REF_AREA", "TIME_PERIOD", "UNIT_MEASURE", "INTTN_CHNNL", "PYMNT_SYSTM"]
    t, v = F.col("TYP_TRNSCTN"), F.col("OBS_VALUE")
    agg = present_rows(obs).groupBy(*keys).agg(
        F.count_if(t == "TOT").alias("n_tot"),
        F.sum(F.when(t == "TOT", v)).alias("total_reported"),
        F.coalesce(F.sum(F.when(t.isNotNull() & (t != "TOT"), v)), F.lit(0.0)).alias("parts_sum"),
    )
    return agg.where(F.col("n_tot") > 0).select(
        *keys, "total_reported", "parts_sum", (F.col("total_reported") - F.col("parts_sum")).alias("difference"))


def yoy_growth_by_type(obs: DataFrame, unit: str = "PN") -> DataFrame:
    """Growth of each type's half-year total against the same half one year earlier."""
    totals = volume_by_type(obs, unit).withColumn("idx", half_year_index("TIME_PERIOD")).where(
        F.col("idx").isNotNull())
    year_before = Window.partitionBy("TYP_TRNSCTN").orderBy("idx").rangeBetween(-2, -2)
    prior = F.first("total_value").over(year_before)
    with_prior = totals.select("TIME_PERIOD", "TYP_TRNSCTN", "total_value", prior.alias("prior_value"))
    p = F.col("prior_value")
    growth = F.round((F.try_divide(F.col("total_value"), F.when(p != 0, p)) - F.lit(1)) * F.lit(100), 2)
    return with_prior.withColumn("growth_pct", growth)


def _runner(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_observations(spark, tables_dir))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


run_system_concentration_index = _runner(system_concentration_index)
run_channel_share_pivot = _runner(channel_share_pivot)
run_average_transaction_value = _runner(average_transaction_value)
run_scaled_country_totals = _runner(scaled_country_totals)
run_dimension_rollup = _runner(dimension_rollup)
run_status_profile = _runner(status_profile)
run_country_type_mix = _runner(country_type_mix)
run_moving_average_by_type = _runner(moving_average_by_type)
run_system_share_change = _runner(system_share_change)
run_reporting_coverage = _runner(reporting_coverage)
run_country_rank_per_period = _runner(country_rank_per_period)
run_top_countries_per_period = _runner(top_countries_per_period)
run_cumulative_country_totals = _runner(cumulative_country_totals)
run_approx_distinct_series = _runner(approx_distinct_series)
run_approx_value_quantiles = _runner(approx_value_quantiles)
run_mart_consistency_check = _runner(mart_consistency_check)
run_total_vs_parts = _runner(total_vs_parts)
run_yoy_growth_by_type = _runner(yoy_growth_by_type)


# Reference SQL (DuckDB dialect) over a view named ``observations``; the tests
# compare each query with it. PRESENT is the rule for a usable measure.
PRESENT = "OBS_VALUE IS NOT NULL AND NOT isnan(OBS_VALUE)"


def _round2(expr: str) -> str:
    """Half-up rounding to two places through exact decimal text, as Spark rounds doubles."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


SYSTEM_CONCENTRATION_INDEX_SQL = f"""
WITH parts AS (
  SELECT TIME_PERIOD, UNIT_MEASURE, PYMNT_SYSTM, sum(OBS_VALUE) AS system_value
  FROM observations WHERE {PRESENT} AND TIME_PERIOD IS NOT NULL AND UNIT_MEASURE IS NOT NULL
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, sum(system_value) OVER (PARTITION BY TIME_PERIOD, UNIT_MEASURE) AS total_value,
         row_number() OVER (PARTITION BY TIME_PERIOD, UNIT_MEASURE
                            ORDER BY system_value DESC, PYMNT_SYSTM ASC NULLS LAST) AS rn
  FROM parts)
SELECT TIME_PERIOD, UNIT_MEASURE, count(*) AS n_systems,
       sum(power(system_value / nullif(total_value, 0), 2)) AS hhi,
       max(CASE WHEN rn = 1 THEN PYMNT_SYSTM END) AS top_system,
       max(CASE WHEN rn = 1 THEN {_round2('system_value / nullif(total_value, 0) * 100')} END) AS top_share_pct
FROM ranked GROUP BY 1, 2
"""


def _pivot_share(cond: str) -> str:
    return _round2(f"sum(CASE WHEN {cond} THEN channel_value END) / nullif(max(total_value), 0) * 100")


CHANNEL_SHARE_PIVOT_SQL = f"""
WITH parts AS (
  SELECT TIME_PERIOD, UNIT_MEASURE, INTTN_CHNNL, sum(OBS_VALUE) AS channel_value
  FROM observations WHERE {PRESENT} AND TIME_PERIOD IS NOT NULL AND UNIT_MEASURE IS NOT NULL
  GROUP BY 1, 2, 3),
shares AS (
  SELECT *, sum(channel_value) OVER (PARTITION BY TIME_PERIOD, UNIT_MEASURE) AS total_value FROM parts)
SELECT TIME_PERIOD, UNIT_MEASURE, max(total_value) AS total_value,
  {_pivot_share("INTTN_CHNNL = 'WEB'")} AS share_WEB,
  {_pivot_share("INTTN_CHNNL = 'POS'")} AS share_POS,
  {_pivot_share("INTTN_CHNNL = 'ATM'")} AS share_ATM,
  {_pivot_share("INTTN_CHNNL = 'MOB'")} AS share_MOB,
  {_pivot_share("INTTN_CHNNL = 'PAP'")} AS share_PAP,
  {_pivot_share("INTTN_CHNNL = 'ELE'")} AS share_ELE,
  {_pivot_share("INTTN_CHNNL = 'Z'")} AS share_Z,
  {_pivot_share("INTTN_CHNNL IS NULL")} AS share_NONE,
  {_pivot_share("INTTN_CHNNL NOT IN ('WEB', 'POS', 'ATM', 'MOB', 'PAP', 'ELE', 'Z')")} AS share_OTHER
FROM shares GROUP BY 1, 2
"""

AVERAGE_TRANSACTION_VALUE_SQL = f"""
SELECT REF_AREA, TIME_PERIOD, TYP_TRNSCTN, total_count, total_eur,
       total_eur / nullif(total_count, 0) AS avg_value_eur
FROM (SELECT REF_AREA, TIME_PERIOD, TYP_TRNSCTN,
             sum(CASE WHEN UNIT_MEASURE = 'PN' THEN OBS_VALUE * power(10, UNIT_MULT) END) AS total_count,
             sum(CASE WHEN UNIT_MEASURE = 'EUR' THEN OBS_VALUE * power(10, UNIT_MULT) END) AS total_eur
      FROM observations WHERE {PRESENT} GROUP BY 1, 2, 3) g
WHERE total_count IS NOT NULL AND total_eur IS NOT NULL
"""

SCALED_COUNTRY_TOTALS_SQL = f"""
SELECT REF_AREA, TIME_PERIOD, UNIT_MEASURE, sum(OBS_VALUE * power(10, UNIT_MULT)) AS total_scaled
FROM observations WHERE {PRESENT} GROUP BY 1, 2, 3
"""

DIMENSION_ROLLUP_SQL = f"""
SELECT CASE grouping(REF_AREA, TYP_TRNSCTN) WHEN 0 THEN 'detail' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       REF_AREA, TYP_TRNSCTN, sum(OBS_VALUE) AS total_value
FROM observations WHERE {PRESENT} AND UNIT_MEASURE = 'PN'
GROUP BY ROLLUP (REF_AREA, TYP_TRNSCTN)
"""

STATUS_PROFILE_SQL = f"""
SELECT TIME_PERIOD, OBS_STATUS, CONF_STATUS, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT ({PRESENT})) AS n_missing,
       sum(OBS_VALUE) FILTER (WHERE {PRESENT}) AS value_sum
FROM observations GROUP BY 1, 2, 3
"""

COUNTRY_TYPE_MIX_SQL = f"""
SELECT REF_AREA, TIME_PERIOD, TYP_TRNSCTN, type_value, country_value,
       {_round2('type_value / nullif(country_value, 0) * 100')} AS share_pct
FROM (SELECT *, sum(type_value) OVER (PARTITION BY REF_AREA, TIME_PERIOD) AS country_value
      FROM (SELECT REF_AREA, TIME_PERIOD, TYP_TRNSCTN, sum(OBS_VALUE) AS type_value
            FROM observations WHERE {PRESENT} AND UNIT_MEASURE = 'PN' AND TIME_PERIOD IS NOT NULL
            GROUP BY 1, 2, 3) p) s
"""

MOVING_AVERAGE_BY_TYPE_SQL = f"""
SELECT TIME_PERIOD, TYP_TRNSCTN, total_value,
       avg(total_value) OVER (PARTITION BY TYP_TRNSCTN ORDER BY TIME_PERIOD
                              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM (SELECT TIME_PERIOD, TYP_TRNSCTN, sum(OBS_VALUE) AS total_value
      FROM observations WHERE {PRESENT} AND UNIT_MEASURE = 'PN' AND TIME_PERIOD IS NOT NULL
      GROUP BY 1, 2) t
"""

SYSTEM_SHARE_CHANGE_SQL = f"""
WITH parts AS (
  SELECT TIME_PERIOD, UNIT_MEASURE, PYMNT_SYSTM, sum(OBS_VALUE) AS system_value
  FROM observations WHERE {PRESENT} AND TIME_PERIOD IS NOT NULL AND UNIT_MEASURE IS NOT NULL
  GROUP BY 1, 2, 3),
shares AS (
  SELECT TIME_PERIOD, UNIT_MEASURE, PYMNT_SYSTM,
         {_round2('system_value / nullif(sum(system_value) OVER (PARTITION BY TIME_PERIOD, UNIT_MEASURE), 0) * 100')}
           AS share_pct
  FROM parts)
SELECT TIME_PERIOD, UNIT_MEASURE, PYMNT_SYSTM, share_pct,
       lag(share_pct) OVER (PARTITION BY UNIT_MEASURE, PYMNT_SYSTM ORDER BY TIME_PERIOD) AS prev_share_pct,
       share_pct - lag(share_pct) OVER (PARTITION BY UNIT_MEASURE, PYMNT_SYSTM ORDER BY TIME_PERIOD) AS change_pp
FROM shares
"""

REPORTING_COVERAGE_SQL = f"""
SELECT TIME_PERIOD, TYP_TRNSCTN, count(DISTINCT REF_AREA) AS n_countries, count(DISTINCT KEY) AS n_series
FROM observations WHERE {PRESENT} AND TIME_PERIOD IS NOT NULL GROUP BY 1, 2
"""

_COUNTRY_PERIOD = f"""
SELECT TIME_PERIOD, REF_AREA, sum(OBS_VALUE) AS total_value
FROM observations WHERE {PRESENT} AND UNIT_MEASURE = 'PN' AND TIME_PERIOD IS NOT NULL GROUP BY 1, 2
"""

COUNTRY_RANK_PER_PERIOD_SQL = f"""
SELECT TIME_PERIOD, REF_AREA, total_value,
       CAST(rank() OVER (PARTITION BY TIME_PERIOD ORDER BY total_value DESC) AS INTEGER) AS rank
FROM ({_COUNTRY_PERIOD}) t
"""

TOP_COUNTRIES_PER_PERIOD_SQL = f"""
SELECT * FROM ({COUNTRY_RANK_PER_PERIOD_SQL}) r WHERE rank <= 5
"""

CUMULATIVE_COUNTRY_TOTALS_SQL = f"""
SELECT REF_AREA, TIME_PERIOD, total_value,
       sum(total_value) OVER (PARTITION BY REF_AREA ORDER BY TIME_PERIOD
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_value
FROM ({_COUNTRY_PERIOD}) t
"""

MART_CONSISTENCY_CHECK_SQL = f"""
WITH t AS (SELECT TIME_PERIOD, UNIT_MEASURE, sum(total_value) AS type_total
           FROM (SELECT TIME_PERIOD, TYP_TRNSCTN, UNIT_MEASURE, sum(OBS_VALUE) AS total_value
                 FROM observations WHERE {PRESENT} GROUP BY 1, 2, 3) e GROUP BY 1, 2),
     c AS (SELECT TIME_PERIOD, UNIT_MEASURE, sum(total_value) AS country_total
           FROM (SELECT REF_AREA, TIME_PERIOD, UNIT_MEASURE, sum(OBS_VALUE) AS total_value
                 FROM observations WHERE {PRESENT} GROUP BY 1, 2, 3) m GROUP BY 1, 2)
SELECT coalesce(t.TIME_PERIOD, c.TIME_PERIOD) AS TIME_PERIOD,
       coalesce(t.UNIT_MEASURE, c.UNIT_MEASURE) AS UNIT_MEASURE, type_total, country_total,
       coalesce(abs(type_total - country_total)
                <= 1e-9 * greatest(abs(type_total), abs(country_total)) + 1e-9, false) AS consistent
FROM t FULL OUTER JOIN c
  ON t.TIME_PERIOD IS NOT DISTINCT FROM c.TIME_PERIOD AND t.UNIT_MEASURE IS NOT DISTINCT FROM c.UNIT_MEASURE
"""

TOTAL_VS_PARTS_SQL = f"""
SELECT REF_AREA, TIME_PERIOD, UNIT_MEASURE, INTTN_CHNNL, PYMNT_SYSTM, total_reported, parts_sum,
       total_reported - parts_sum AS difference
FROM (SELECT REF_AREA, TIME_PERIOD, UNIT_MEASURE, INTTN_CHNNL, PYMNT_SYSTM,
             count(*) FILTER (WHERE TYP_TRNSCTN = 'TOT') AS n_tot,
             sum(OBS_VALUE) FILTER (WHERE TYP_TRNSCTN = 'TOT') AS total_reported,
             coalesce(sum(OBS_VALUE) FILTER (WHERE TYP_TRNSCTN <> 'TOT'), 0) AS parts_sum
      FROM observations WHERE {PRESENT} GROUP BY 1, 2, 3, 4, 5) g
WHERE n_tot > 0
"""

YOY_GROWTH_BY_TYPE_SQL = f"""
WITH t AS (
  SELECT TIME_PERIOD, TYP_TRNSCTN, sum(OBS_VALUE) AS total_value
  FROM observations
  WHERE {PRESENT} AND UNIT_MEASURE = 'PN' AND regexp_full_match(TIME_PERIOD, '[0-9]{{4}}-S[12]')
  GROUP BY 1, 2)
SELECT a.TIME_PERIOD, a.TYP_TRNSCTN, a.total_value, b.total_value AS prior_value,
       {_round2('(a.total_value / nullif(b.total_value, 0) - 1) * 100')} AS growth_pct
FROM t a LEFT JOIN t b
  ON a.TYP_TRNSCTN IS NOT DISTINCT FROM b.TYP_TRNSCTN
 AND b.TIME_PERIOD = CAST(CAST(left(a.TIME_PERIOD, 4) AS INTEGER) - 1 AS VARCHAR) || right(a.TIME_PERIOD, 3)
"""
