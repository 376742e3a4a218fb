"""Mix the sources of a corpus to target weights.

The sizes are summed per source, a target is set for each source, and every
document is emitted ``floor(rate)`` times plus one more copy with a
probability equal to the rate's fraction, where the rate is the source's
target divided by its size. The draw is a hash of the document's key and a
seed, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.shared import BROADCAST_ROWS, free_name, read_table, running_start, stage

#: A run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: No source is repeated more often than this.
MOST_REPEATS = 3
#: Seeds tried for each source; the one whose draws come nearest to the target is used.
SEEDS = 32


def count_words(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The targets share the sum of all sizes by weight. A target stops at
    ``most`` times its source's size and the excess is shared out again by
    weight among the others until none is above. Each pass is one small
    aggregate, and each caps at least one more source.
    """
    size, weight = F.col("source_size").cast("double"), F.col("weight").cast("double")
    total, capped_count, level = None, -1, 0.0
    while True:
        is_capped = size * most <= weight * F.lit(level)
        sums = sources.agg(F.sum(size).alias("total"), F.sum(is_capped.cast("long")).alias("capped"),
                           F.sum(F.when(is_capped, size * most)).alias("fixed"),
                           F.sum(F.when(~is_capped, weight)).alias("open")).first()
        total = sums["total"] or 0.0
        if sums["capped"] in (None, capped_count) or not sums["open"]:
            break
        capped_count, level = sums["capped"], (total - (sums["fixed"] or 0.0)) / sums["open"]
    return sources.withColumn("target", F.least(size * most, weight * F.lit(level)))


def copies(key: Column, size: Column, rate: Column, seed: Column) -> Column:
    """How often the mix takes a document: the rate's whole part, plus a draw for its fraction."""
    draw = F.pmod(F.xxhash64(key, size, seed), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def source_rates(sized: DataFrame, weight_of_rank: Column, most: float = MOST_REPEATS,
                 seeds: int = SEEDS) -> DataFrame:
    """One staged row per source of the staged rows (key, source, size): its size, target, rate and seed.

    ``weight_of_rank`` gives a source's weight from its ``rank`` among the
    sources in code point order, from 0, null last; a null source is a source
    of its own. An empty table gives no rows.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = running_start(totals, [F.col("source").asc_nulls_last()], F.lit(1), "source-ranks", start="rank")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    rates = stage(capped_targets(stage(ranked.withColumn("weight", weight_of_rank), "source-weights"), most)
                  .withColumn("rate", rate), "source-rates")

    # The draws of all seeds are summed at once, then each source keeps its best seed.
    drawn = with_rates(sized, "source", rates).groupBy(F.col("rate_source").alias("source"), "target").agg(
        *[F.sum(copies(F.col("key"), F.col("size"), F.col("rate"), F.lit(s)) * F.col("size")).alias(f"taken_{s}")
          for s in range(seeds)])
    misses = F.array(*[F.struct(F.abs(F.col(f"taken_{s}") - F.col("target")), F.lit(s).alias("seed"))
                       for s in range(seeds)])
    best = drawn.select("source", F.array_min(misses)["seed"].alias("seed"))
    same = F.col("source").eqNullSafe(F.col("best_source"))
    return stage(rates.join(best.withColumnRenamed("source", "best_source"), same)
                 .select("source", "source_size", "target", "rate", "seed"), "source-seeds")


def with_rates(docs: DataFrame, source: str, rates: DataFrame) -> DataFrame:
    """``docs`` with its source's size, target, rate and seed."""
    renamed = rates.withColumnRenamed("source", "rate_source")
    if renamed.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        renamed = F.broadcast(renamed)
    return docs.join(renamed, docs[source].eqNullSafe(renamed["rate_source"]))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                weight_of_rank: Column | None = None) -> DataFrame:
    """The mixed corpus: ``docs`` with each document repeated as often as the mix takes it.

    All columns are kept. Rows with the same key and size share their draw; a
    null key is a key like any other, and documents without words follow their
    source's rate.
    """
    weight = F.lit(1) if weight_of_rank is None else weight_of_rank
    size = count_words(F.col(text))
    rates = source_rates(stage(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                                           size.alias("size")), "sizes"), weight)
    plan = free_name(docs.columns, "mix_plan")
    by_source = rates.select(F.struct("source", "rate", "seed").alias(plan))
    if by_source.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        by_source = F.broadcast(by_source)
    taken = copies(F.col(key), size, F.col(f"{plan}.rate"), F.col(f"{plan}.seed"))
    return (docs.join(by_source, F.col(source).eqNullSafe(F.col(f"{plan}.source")))
            .withColumn(plan, F.explode(F.array_repeat(F.lit(1), taken.cast("int"))))
            .select(*docs.columns))


def run_source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed by source; sources weigh 1, 2, 3, repeating, in code point order.

    Returns doc_id, size (words), the source's size and target, ``taken`` (words
    the mix takes, repeats counted), source and copies.
    """
    sized = stage(read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").alias("key"), "source", count_words(F.col("text")).alias("size")), "sizes")
    rates = source_rates(sized, F.col("rank") % 3 + 1)
    taken = copies(F.col("key"), F.col("size"), F.col("rate"), F.col("seed"))
    return with_rates(sized, "source", rates).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target",
        (taken * F.col("size")).cast("long").alias("taken"), sized["source"], taken.alias("copies"))
