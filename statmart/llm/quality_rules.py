"""Quality rules: length and repetition, and perplexity bands per language.

A character n-gram model is counted over all different texts. A text's score is
its mean negative log probability per byte. Around the median of its language, the
scores of ordinary texts spread with one over the square root of their length,
so a text is judged by its distance times that root. Texts far outside the
usual spread, above or below, are rejected: symbol noise, tables and shouting
are as predictable or as surprising as no ordinary prose is.

Model, medians and spreads take each text once, however many documents hold it,
so copies don't change the verdict on other documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm import worker_cache
from statmart.llm.char_model import CharModel, fit, grams_of
from statmart.llm.shared import free_name, join_counted, read_table, stage
from statmart.llm.word_arrays import IS_SPACE, TextGroup, hash_spans, mix, text_groups, windows_of, words_of

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: Half the width of a language's band, in medians of the absolute distance; nine are six standard deviations.
BAND_WIDTH = 9.0
#: A language with fewer different texts, or with less than this part of the usual spread, takes the usual one.
LEAST_TEXTS, LEAST_SPREAD = 20, 0.25

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def in_texts(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    sums = np.r_[0, np.cumsum(flags)]
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeated(hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that groups equal hashes of one text, and which items in that order equal the one before."""
    keys = hashes ^ mix(text_of.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    return order, np.r_[False, keys[order][1:] == keys[order][:-1]][:len(keys)]


def text_counts(group: TextGroup) -> list[np.ndarray]:
    """The values of ``COUNTS`` for each text."""
    n_texts, data, offsets = len(group.offsets) - 1, group.data, group.offsets
    words = words_of(group)
    inside = ~IS_SPACE[data]
    word_chars = in_texts(inside & ((data & 0xC0) != 0x80), offsets)

    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.r_[offsets[:-1], breaks + 1])
    ends = np.sort(np.r_[breaks, offsets[1:]])
    line_text = np.repeat(np.arange(n_texts), 1 + np.diff(np.searchsorted(breaks, offsets)))
    sums = np.r_[0, np.cumsum(inside)]
    full = sums[ends] > sums[starts]
    line_text = line_text[full]
    order, again = repeated(hash_spans(data, starts, ends)[full], line_text)
    dup_lines = np.bincount(line_text[order[again]], minlength=n_texts)

    hashes, first = windows_of(words, REPEAT_WINDOW)
    text_of = words.text_of
    order, again = repeated(hashes, text_of[first])
    twice = again | np.r_[again[1:], False][:len(again)]
    edges = np.zeros(len(text_of) + 1, np.int64)
    np.add.at(edges, first[order[twice]], 1)
    np.add.at(edges, first[order[twice]] + REPEAT_WINDOW, -1)
    repeat_words = np.bincount(text_of[np.cumsum(edges[:-1]) > 0], minlength=n_texts)
    return [words.counts, word_chars, in_texts(SYMBOL[data], offsets), dup_lines, repeat_words]


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to (gram, n): the partition's n-grams, each once."""
    worker_cache.drop()
    keys, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for batch in batches:
        for group in text_groups(batch.column(0)):
            more, n = np.unique(grams_of(group), return_counts=True)
            merged, where = np.unique(np.r_[keys, more], return_inverse=True)
            counts = np.bincount(where, np.r_[counts, n], len(merged)).astype(np.int64)
            keys = merged
    yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts)], ["gram", "n"])


def different_texts(docs: DataFrame, text: str) -> DataFrame:
    """Each text once. Only texts that several rows hold are shuffled, after one was taken from each partition."""
    texts = docs.select(F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    repeated = stage(texts.groupBy("text_hash").count().where("count > 1").select("text_hash"), "repeated-texts")
    single = join_counted(texts, repeated, ["text_hash"], "left_anti").select("text")
    copied = join_counted(texts, repeated, ["text_hash"], "left_semi").groupBy("text_hash").agg(F.first("text").alias("text"))
    return single.union(copied.select("text"))


def train_model(docs: DataFrame, text: str) -> CharModel:
    """The model of all different texts. At most 2**24 rows reach the driver, whatever the input."""
    counted = different_texts(docs, text).mapInArrow(count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    table = counted.toArrow().sort_by("gram")
    return fit(table["gram"].to_numpy(), table["n"].to_numpy())


def scorer(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(text, other columns) to (other columns, counts, n_bytes, score)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_cache.drop()
        for batch in batches:
            for group in text_groups(batch.column(0)):
                logs = np.r_[0.0, np.cumsum(np.log(model.value.probability(grams_of(group))))]
                n_bytes = np.diff(group.offsets)
                surprise = (logs[group.offsets[:-1]] - logs[group.offsets[1:]]) / np.maximum(n_bytes, 1)
                kept = batch.slice(group.first, group.last - group.first)
                values = [*text_counts(group), n_bytes, surprise]
                yield pa.RecordBatch.from_arrays([*kept.columns[1:], *map(pa.array, values)],
                                                 [*kept.schema.names[1:], *COUNTS, "n_bytes", "score"])
    return score


def judge_texts(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> DataFrame:
    """One row per document: key, row_hash (of key and text), counts, score, base_failed and kept.

    A text fails by itself with fewer than 20 words, or when over 30 % of its
    words lie in runs of eight words that it holds twice or more. Others must
    lie within the band of their language; documents without a language have a
    band of their own. Where no language has enough texts to tell a spread, there
    are no bands. Null and empty texts have no words and fail.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(train_model(docs, text))
    rows = docs.select(F.col(text).alias("text"), F.col(key).cast("long").alias("key"), F.col(lang).alias("lang"),
                       F.xxhash64(key, text).alias("row_hash"), F.xxhash64(text).alias("text_hash"))
    schema = ", ".join(["key long", "lang string", "row_hash long", "text_hash long", *[f"{c} long" for c in COUNTS], "n_bytes long",
                        "score double"])
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    scored = stage(rows.mapInArrow(scorer(model), schema).withColumn("base_failed", failed), "scores")

    distance = (F.col("score") - F.col("middle")) * F.sqrt("n_bytes")
    judged = stage(scored.where("not base_failed").groupBy("lang", "text_hash").agg(
        F.min("score").alias("score"), F.min("n_bytes").alias("n_bytes")), "judged")
    middles = stage(judged.groupBy(F.col("lang").alias("of_lang")).agg(
        F.percentile_approx("score", 0.5, 10_000).alias("middle")), "middles")
    same = F.col("lang").eqNullSafe(F.col("of_lang"))
    spreads = stage(judged.join(middles, same).groupBy("of_lang", "middle").agg(
        F.percentile_approx(F.abs(distance), 0.5, 10_000).alias("own"), F.count("*").alias("n_texts")), "spreads")
    # The upper median, so that of two languages the one full of similar texts doesn't count.
    usual = spreads.where(F.col("n_texts") >= LEAST_TEXTS).agg((-F.percentile_approx(-F.col("own"), 0.5)).alias("usual"))
    trusted = (F.col("n_texts") >= LEAST_TEXTS) & (F.col("own") >= LEAST_SPREAD * F.col("usual"))
    bands = stage(spreads.crossJoin(F.broadcast(usual)).select(
        "of_lang", "middle", F.when(trusted, F.col("own")).otherwise(F.col("usual")).alias("spread")), "bands")
    inside = F.col("spread").isNull() | (F.abs(distance) <= BAND_WIDTH * F.col("spread"))
    return scored.join(bands, same, "left").withColumn("kept", ~F.col("base_failed") & inside).drop("of_lang", "text_hash")


def keep_good_texts(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that the rules reject."""
    row_hash = free_name(docs.columns, "row_hash")
    rejected = stage(judge_texts(docs, text, lang, key).where("not kept")
                     .select(F.col("row_hash").alias(row_hash)).distinct(), "rejected")
    return join_counted(docs.withColumn(row_hash, F.xxhash64(key, text)), rejected, [row_hash], "left_anti").select(
        *docs.columns)


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document: doc_id, counts, base_failed, kept, and the score with its language's middle."""
    found = judge_texts(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("key").alias("doc_id"), *COUNTS, "base_failed", "kept", "score", "middle", "spread")
