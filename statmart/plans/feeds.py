"""Watching the publishers' feeds: which of them have stopped delivering."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.sources.lake import read_table

#: Months between the deliveries of a feed, by its cadence.
CADENCE_MONTHS = {"monthly": 1, "quarterly": 3, "semiannual": 6}
DAY_MICROS = 86_400_000_000


def plus_months(time: Column, months: Column) -> Column:
    """The same time of day in UTC some months later; a day that the month lacks becomes its last."""
    micros = F.unix_micros(time.cast("timestamp"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(micros / DAY_MICROS).cast("int"))
    return F.timestamp_micros(F.unix_date(F.add_months(day, months)).cast("long") * DAY_MICROS + F.pmod(micros, F.lit(DAY_MICROS)))


def overdue_sources(sources: DataFrame, manifest: DataFrame, docs: DataFrame, now: datetime | None = None) -> DataFrame:
    """Every source with its deliveries and when the next is due by its cadence; a source of another cadence is never due.

    A delivery is a successful fetch or a code-list document. ``now`` is by default the latest time in the two
    tables. Inactive sources are not overdue.
    """
    fetched = F.col("http_status") == 200
    events = manifest.select("source_id", F.when(fetched, F.col("fetched_at")).alias("delivered_at"), F.col("fetched_at").alias("seen_at")).union(
        docs.select("source_id", "published_at", "published_at"))
    seen = events.groupBy("source_id").agg(
        F.count("delivered_at").alias("deliveries"), (F.count("*") - F.count("delivered_at")).alias("failed_fetches"),
        F.max("delivered_at").cast("timestamp").alias("last_delivery_at"), F.max("seen_at").cast("timestamp").alias("seen_at"))
    present = F.lit(now or seen.agg(F.max("seen_at")).first()[0]).cast("timestamp")
    months = F.coalesce(*[F.when(F.col("cadence") == cadence, F.lit(n)) for cadence, n in CADENCE_MONTHS.items()])
    due = plus_months(F.coalesce("last_delivery_at", F.col("added_at").cast("timestamp")), months)
    none = F.lit(0).cast("long")
    return sources.join(seen, "source_id", "left").withColumn("due_at", due).select(
        "source_id", "dataset", F.coalesce("deliveries", none).alias("deliveries"), F.coalesce("failed_fetches", none).alias("failed_fetches"),
        "last_delivery_at", "due_at", F.coalesce(F.col("active") & (F.col("due_at") < present), F.lit(False)).alias("overdue"))


def run_overdue_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overdue_sources(*[read_table(spark, tables_dir, name) for name in ("feed_sources", "extract_manifest", "codelist_docs")])


OVERDUE_SOURCES_SQL = """
WITH e AS (SELECT source_id, CASE WHEN http_status = 200 THEN fetched_at END AS delivered, fetched_at AS seen FROM extract_manifest
           UNION ALL SELECT source_id, published_at, published_at FROM codelist_docs),
d AS (SELECT source_id, count(delivered) AS deliveries, count(*) - count(delivered) AS failed_fetches,
             max(delivered) AS last_delivery_at FROM e GROUP BY 1),
s AS (SELECT f.source_id, dataset, coalesce(deliveries, 0) AS deliveries, coalesce(failed_fetches, 0) AS failed_fetches,
             last_delivery_at, active, coalesce(last_delivery_at, added_at) + CASE cadence WHEN 'monthly' THEN INTERVAL 1 MONTH
               WHEN 'quarterly' THEN INTERVAL 3 MONTH WHEN 'semiannual' THEN INTERVAL 6 MONTH END AS due_at
      FROM feed_sources f LEFT JOIN d USING (source_id))
SELECT source_id, dataset, deliveries, failed_fetches, last_delivery_at, due_at,
       coalesce(active AND due_at < (SELECT max(seen) FROM e), false) AS overdue FROM s
"""
