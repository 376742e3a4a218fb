"""Near-duplicate documents by word shingles, found with fast similarity sketches.

A document is its set of distinct five-word shingles. Sketching throws every
shingle into one of the sketch's bins, round after round, until each bin holds
a value; the last rounds fill the bins one by one, so none stays empty however
few shingles there are. Two sketches agree in a bin with a probability equal
to the sets' similarity, closely concentrated around it. Bands of bins put
similar documents into common buckets, and links are confirmed on the full
sets.

Documents with equal sets form a class and only one of them is compared. In a
bucket, all are first compared with its smallest document, the pivot. Only
documents that this leaves in different components are then compared with each
other, by how their sets differ from the pivot's, which gives the exact size of
their intersection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm import worker_cache
from statmart.llm.components import connected_components
from statmart.llm.shared import free_name, join_counted, read_table, stage
from statmart.llm.word_arrays import Words, join_hashes, mix, text_groups, windows_of, words_of

SHINGLE_WORDS = 5
#: With 36 bands of 6 bins, documents of similarity 0.85 share no bucket once in 20 million pairs.
BANDS, BAND_BINS = 36, 6
BINS = BANDS * BAND_BINS
EMPTY = np.uint64(2**64 - 1)


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, sorted within each, and how many each text has.

    A text of fewer words has all of them as its one shingle; without words it has none.
    """
    hashes, first = windows_of(words, SHINGLE_WORDS)
    ends = np.cumsum(words.counts)
    starts = ends - words.counts
    bounds = np.searchsorted(first, np.r_[starts, len(words.hashes)])
    sets = []
    for i, n in enumerate(words.counts):
        if n >= SHINGLE_WORDS:
            sets.append(np.unique(hashes[bounds[i]:bounds[i + 1]]))
        else:
            sets.append(join_hashes([words.hashes[k:k + 1] for k in range(starts[i], ends[i])]) if n
                        else np.zeros(0, np.uint64))
    return np.concatenate(sets), np.array([len(s) for s in sets])


def sketch(shingles: np.ndarray, counts: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` values for each text; ``EMPTY`` where a text has no shingle."""
    text_of = np.repeat(np.arange(len(counts)), counts)
    out = np.full(len(counts) * bins, EMPTY)
    for turn in range(2 * bins):
        thrown = mix(shingles + np.uint64((turn + 1) * 0xA24BAED4963EE407 % 2**64))
        if turn < bins:
            place = ((thrown >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:
            place = turn - bins
        value = (thrown & np.uint64(2**32 - 1)) | np.uint64(turn << 32)
        np.minimum.at(out, text_of * bins + place, value)
        open_texts = (out.reshape(-1, bins) == EMPTY).any(axis=1)
        left = open_texts[text_of]
        text_of, shingles = text_of[left], shingles[left]
        if not len(shingles):
            break
    return out.reshape(-1, bins)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One bucket key for each band of each sketch."""
    bands = sketches.reshape(len(sketches), BANDS, BAND_BINS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sketches), 1))
    for k in range(BAND_BINS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return keys


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), pa.array(values.view(np.int64)))


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, n_shingles, digest of the set in two halves, bucket keys)."""
    worker_cache.drop()
    for batch in batches:
        for group in text_groups(batch.column(1)):
            shingles, counts = shingle_sets(words_of(group, lower=True))
            ends = np.cumsum(counts)
            sums = [np.r_[np.uint64(0), np.cumsum(mix(shingles ^ np.uint64(salt)))] for salt in (11, 23)]
            halves = [(s[ends] - s[ends - counts]).view(np.int64) for s in sums]
            some = counts > 0
            keys = band_keys(sketch(shingles, counts))[some].ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(group.first, group.last - group.first), pa.array(counts), *map(pa.array, halves),
                 lists(keys, some * BANDS)], ["id", "n_shingles", "digest", "digest_2", "bands"])


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, distinct shingles)."""
    worker_cache.drop()
    for batch in batches:
        for group in text_groups(batch.column(1)):
            shingles, counts = shingle_sets(words_of(group, lower=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(group.first, group.last - group.first), lists(shingles, counts)],
                ["id", "shingles"])


def compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare the full sets of each staged pair (pivot, id); only the texts of such pairs are read again.

    Adds the sizes of both sets and what the document's set has more
    (``added``) and less (``removed``) than the pivot's.
    """
    ids = stage(pairs.select(F.explode(F.array("pivot", "id")).alias("id")).distinct(), "pair-ids")
    sets = stage(join_counted(texts, ids, ["id"], "left_semi").mapInArrow(full_sets, "id long, shingles array<long>")
                 .dropDuplicates(["id"]), "shingle-sets")
    both = pairs.join(sets.toDF("pivot", "pivot_set"), "pivot").join(sets.toDF("id", "set"), "id")
    return stage(both.select("pivot", "id", F.size("pivot_set").alias("pivot_n"), F.size("set").alias("n"),
                             F.array_except("set", "pivot_set").alias("added"),
                             F.array_except("pivot_set", "set").alias("removed")), "compared")


def similar(common: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * common >= percent * (n + m - common)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """(id, n_shingles, component_id) of every row of ``docs``.

    Documents are linked when their sets' intersection is at least ``percent``
    hundredths of their union; a component is named after its smallest key.
    Texts without words are linked with nothing. Rows with the same key are one
    document. A null key is linked with nothing and its component is null.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stage(texts.mapInArrow(signatures, "id long, n_shingles long, digest long, digest_2 long, "
                                                "bands array<long>"), "signatures")
    same_set = ["n_shingles", "digest", "digest_2"]
    usable = signed.where("id is not null and n_shingles > 0")
    # Staged, so that Spark can split the join's largest groups of copies among tasks.
    classes = stage(usable.groupBy(*same_set).agg(F.min("id").alias("first")), "classes")
    members = stage(usable.join(classes, same_set).select(
        "id", "first", F.when(F.col("id") == F.col("first"), F.col("bands"))
        .alias("bands")), "members")
    buckets = members.where("bands is not null").select("id", F.explode("bands").alias("band"))

    lowest = (buckets.groupBy("band").agg(F.min("id").alias("pivot"), F.max("id").alias("high"))
              .where("pivot < high").select("band", "pivot"))
    stars = compared(stage(buckets.join(lowest, "band").where("pivot < id").select("pivot", "id").distinct(), "stars"),
                     texts)
    links = stars.where(similar(F.col("n") - F.size("added"), F.col("n"), F.col("pivot_n"), percent)).select(
        F.col("pivot").alias("a"), F.col("id").alias("b"))

    # Documents that share a bucket but not a component are compared by their differences from its pivot.
    parts = connected_components(links)
    placed = stars.join(parts.toDF("id", "part"), "id", "left").withColumn("part", F.coalesce("part", "id"))
    several = placed.groupBy("pivot").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    placed = stage(placed.join(several.select("pivot"), "pivot")
                   .select("pivot", "pivot_n", "id", "part", "n", "added", "removed"), "several-parts")
    others = placed.drop("pivot_n").toDF("pivot", "id_2", "part_2", "n_2", "added_2", "removed_2")
    common = (F.col("pivot_n") - F.size("removed") - F.size("removed_2")
              + F.size(F.array_intersect("removed", "removed_2")) + F.size(F.array_intersect("added", "added_2")))
    size_fits = 100 * F.least("n", "n_2") >= percent * F.greatest("n", "n_2")
    more = placed.join(others, (placed["pivot"] == others["pivot"]) & (F.col("id") < F.col("id_2"))
                       & (F.col("part") != F.col("part_2")) & size_fits
                       & similar(common, F.col("n"), F.col("n_2"), percent)).select("id", "id_2")

    every = links.union(more).union(members.select(F.col("first").alias("a"), F.col("id").alias("b")))
    return signed.select("id", "n_shingles").join(connected_components(every).toDF("id", "component_id"), "id", "left") \
        .withColumn("component_id", F.coalesce("component_id", "id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest key.

    Rows with a null key stay. Of rows that share a key one stays.
    """
    found = near_duplicates(docs, key, text, percent)
    dropped, repeated = free_name(docs.columns, "dropped_id"), found.where("id is not null").groupBy("id").count()
    losers = stage(found.where("component_id < id").select(F.col("id").alias(dropped)).distinct(), "losers")
    again = stage(repeated.where("count > 1").select(F.col("id").alias(dropped)), "repeated-keys")
    kept = join_counted(docs.withColumn(dropped, F.col(key).cast("long")), losers, [dropped], "left_anti")
    if not again.isEmpty():
        single = join_counted(kept, again, [dropped], "left_anti")
        kept = single.union(join_counted(kept, again, [dropped], "left_semi").dropDuplicates([dropped]))
    return kept.select(*docs.columns)


def run_minhash_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, at a similarity of 0.85 or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group)
    and kept (whether the document is that one).
    """
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
