"""Published figures that give away a withheld value.

A mart row made of a single series shows that series' own value. When any of
the rows it sums is confidential or not for publication, publishing the mart
row discloses what the reporting country withheld.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.plans.jobs import MART_KEYS, SHARE_VALUE, grouping_id_of, mart_partials
from statmart.sources.lake import read_observations

WITHHELD_STATUS = ["C", "N"]


def disclosure_audit(obs: DataFrame) -> DataFrame:
    """One row per mart row that sums a single series with a withheld row: the series and the published value.

    Series are told apart by two 64-bit hashes while all marts are summed in one
    pass, which keeps that aggregation free of text; the few rows found then get
    their KEY back from the series with withheld rows.
    """
    hashes = {"series": F.xxhash64("KEY"), "series_check": F.xxhash64(F.lit("check"), F.col("KEY"))}
    withheld = F.coalesce(F.col("CONF_STATUS").isin(WITHHELD_STATUS), F.lit(False))
    measures = {"withheld": (F.max, withheld)}
    for name, value in hashes.items():
        measures |= {name: (F.min, value), f"{name}_max": (F.max, value)}
    found = mart_partials(obs, measures=measures).where(
        "withheld AND series = series_max AND series_check = series_check_max")
    named = found.join(obs.where(withheld).select("KEY").distinct().withColumns(hashes), list(hashes))

    parts = []
    for mart, keys in MART_KEYS.items():
        member = next(k for k in keys if k not in ("TIME_PERIOD", "UNIT_MEASURE"))
        of_mart = F.col("gid") == grouping_id_of(keys)
        if mart in SHARE_VALUE:  # these marts have no rows without a period or unit
            of_mart &= F.col("TIME_PERIOD").isNotNull() & F.col("UNIT_MEASURE").isNotNull()
        parts.append(F.when(of_mart, F.struct(F.lit(mart).alias("mart"), F.col(member).alias("member"))))
    return named.withColumn("of", F.coalesce(*parts)).where("of IS NOT NULL").select(
        "of.mart", "TIME_PERIOD", "UNIT_MEASURE", "of.member", "KEY", F.col("total_value").alias("value"))


def run_disclosure_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disclosure_audit(read_observations(spark, tables_dir))


# Reference SQL (DuckDB dialect) over a view named ``observations``.
DISCLOSURE_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{mart}' AS mart, TIME_PERIOD, UNIT_MEASURE, {member} AS member, min(KEY) AS KEY, sum(OBS_VALUE) AS value
FROM observations WHERE OBS_VALUE IS NOT NULL AND NOT isnan(OBS_VALUE) {known}
GROUP BY TIME_PERIOD, UNIT_MEASURE, {member}
HAVING count(DISTINCT KEY) = 1 AND bool_or(coalesce(CONF_STATUS IN ('C', 'N'), false))
""" for mart, member, known in (
    ("eu_trend", "TYP_TRNSCTN", ""), ("country_map", "REF_AREA", ""),
    ("online_shift", "INTTN_CHNNL", "AND TIME_PERIOD IS NOT NULL AND UNIT_MEASURE IS NOT NULL"),
    ("system_dominance", "PYMNT_SYSTM", "AND TIME_PERIOD IS NOT NULL AND UNIT_MEASURE IS NOT NULL")))
