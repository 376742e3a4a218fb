"""Mine word collocations with suffix trees that are cut off after a few words.

The first pass over the texts counts words. It tells how many suffixes begin
with each prefix, so prefixes can be grouped until a group's suffixes fill a
task's memory budget; prefixes too frequent for one group are extended by their second
word, and by their third where both words are frequent. The second pass deals all
suffixes to their groups, and each group builds its subtree independently. Repeats of a
suffix are summed before they are sent. A subtree's leaves hold the counts of
three-word phrases, and their totals those of two-word phrases.

Words are compared by 64-bit hashes that include their language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.llm import worker_cache
from statmart.llm.shared import free_name, read_table, stage
from statmart.llm.word_arrays import TextGroup, hash_spans, mix, text_groups, words_of

LEAST_COUNT = 10
PHRASES_PER_LANGUAGE = 2000
#: A shorter phrase is dropped when a longer one holds at least this share of its occurrences.
HELD_PERCENT = 50
#: Suffixes in a group; at 28 bytes each, and a few times that while they are sorted.
GROUP_SUFFIXES = 1_000_000
#: Prefixes are grouped by this many leading bits of the first word's hash.
PREFIX_BITS = 16
#: At most this many words count as frequent.
FREQUENT_WORDS = 1 << 16
#: Texts are read in groups of about this many bytes, and suffixes summed over this many words.
TEXT_BYTES, WORDS_AT_ONCE = 4 << 20, 1 << 20
#: Parts in which each language's phrases are ranked first.
RANK_PARTS = 64

#: Pieces of text end at these characters; white space within a line separates words.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True
BETWEEN_WORDS = BREAKS.copy()
BETWEEN_WORDS[[*b" \t"]] = True

COUNTED = "word long, lang string, spelling string, n long"
SUFFIXES = "suffix_group long, first binary, second binary, third binary, n binary"
PHRASES = "first long, second long, third long, n long"


def language_words(langs: pa.Array, group: TextGroup) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash with language, start, end and piece of every word of a group of texts."""
    words = words_of(group, lower=True, between=BETWEEN_WORDS)
    names = langs.slice(group.first, group.last - group.first).cast(pa.large_string())
    known = names.dictionary_encode()
    spelled = [name.encode() for name in known.dictionary.to_pylist()]
    ends = np.cumsum([len(name) for name in spelled], dtype=np.int64)
    salts = hash_spans(np.frombuffer(b"".join(spelled) + b" ", np.uint8), ends - [len(x) for x in spelled], ends)
    keys = mix(words.hashes ^ mix(salts[known.indices.to_numpy()] + np.uint64(1))[words.text_of]) \
        if len(words.hashes) else words.hashes
    # A piece's number rises at every break and with every text.
    piece = np.searchsorted(np.flatnonzero(BREAKS[group.data]), words.starts) + words.text_of
    return keys, words.starts, words.ends, piece


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) to the distinct words of each group of texts, with their counts."""
    worker_cache.drop()
    for batch in batches:
        for group in text_groups(batch.column(1), TEXT_BYTES):
            keys, starts, ends, _ = language_words(batch.column(0), group)
            distinct, at, counts = np.unique(keys, return_index=True, return_counts=True)
            text, lower = np.searchsorted(group.offsets, starts[at], "right") - 1, group.data.tobytes().lower()
            spelled = [lower[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.view(np.int64)), batch.column(0).take(pa.array(group.first + text)).cast(pa.string()),
                 pa.array(spelled, pa.string()), pa.array(counts)], ["word", "lang", "spelling", "n"])


@dataclass
class Groups:
    """Where suffixes go: the first group and the number of groups of each range of first words."""

    starts: np.ndarray
    parts: np.ndarray
    frequent: np.ndarray

    def of(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        """Group of each suffix. All suffixes of a two-word prefix share one, unless both words are frequent."""
        span = (first >> np.uint64(64 - PREFIX_BITS)).astype(np.int64)
        prefix = mix(first * np.uint64(3) + second)
        prefix = np.where(self.split(first, second), mix(prefix + third), prefix)
        return self.starts[span] + (prefix % self.parts[span].astype(np.uint64)).astype(np.int64)

    def split(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.isin(first, self.frequent) & np.isin(second, self.frequent)


def group_prefixes(words: DataFrame, budget: int) -> Groups:
    """Group neighbouring ranges of first words until they have ``budget`` suffixes; divide ranges that have more.

    The result has a fixed size, however many words there are.
    """
    span = F.shiftrightunsigned("word", 64 - PREFIX_BITS)
    sizes = np.zeros(1 << PREFIX_BITS, np.int64)
    for row in words.groupBy(span.alias("span")).agg(F.sum("n").alias("n")).collect():
        sizes[row["span"]] = row["n"]
    parts = np.maximum(-(-sizes // budget), 1)
    starts, group, filled = np.zeros(len(sizes), np.int64), 0, 0
    for i, (size, n) in enumerate(zip(sizes.tolist(), parts.tolist())):
        if filled and filled + size > budget:
            group, filled = group + 1, 0
        starts[i] = group
        if n > 1:
            group, filled = group + n, 0
        else:
            filled += size
    least = max(budget, int(sizes.sum()) // FREQUENT_WORDS)
    frequent = [row["word"] for row in words.where(F.col("n") > least).select("word").collect()]
    return Groups(starts, parts, np.array(frequent, np.int64).view(np.uint64))


def leaves(first: np.ndarray, second: np.ndarray, third: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort suffixes as the leaves of a tree and sum equal ones."""
    order = np.lexsort((third, second, first))
    first, second, third, n = first[order], second[order], third[order], n[order]
    new = np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]) | (third[1:] != third[:-1])]
    at = np.flatnonzero(new[:len(n)])
    return first[at], second[at], third[at], np.add.reduceat(n, at, dtype=n.dtype) if len(at) else n


def deal_suffixes(batches: Iterator[pa.RecordBatch], groups: Groups) -> Iterator[pa.RecordBatch]:
    """(lang, text) to suffixes of two and three words, summed and packed by group. 0 stands for a piece's end."""
    worker_cache.drop()
    for batch in batches:
        for group in text_groups(batch.column(1), TEXT_BYTES):
            keys, _, _, piece = language_words(batch.column(0), group)
            second, third = np.zeros_like(keys), np.zeros_like(keys)
            second[:-1] = np.where(piece[1:] == piece[:-1], keys[1:], np.uint64(0))
            third[:-1] = np.where(second[:-1] != 0, second[1:], np.uint64(0))
            for start in range(0, len(keys), WORDS_AT_ONCE):
                some = start + np.flatnonzero(second[start:start + WORDS_AT_ONCE])
                found = leaves(keys[some], second[some], third[some], np.ones(len(some), np.uint32))
                to = groups.of(*found[:3])
                order = np.argsort(to, kind="stable")
                columns, to = [column[order] for column in found], to[order]
                at = np.flatnonzero(np.r_[True, to[1:] != to[:-1]][:len(to)])
                ends = np.r_[at[1:], len(to)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to[at]), *(pa.array([c[a:b].tobytes() for a, b in zip(at, ends)], pa.binary())
                                         for c in columns)], ["suffix_group", "first", "second", "third", "n"])


def build_subtree(table: pa.Table, groups: Groups, least: int) -> pa.Table:
    """Phrases of a group that occur ``least`` times or more; ``third`` is 0 in phrases of two words.

    Where a prefix of two words is divided among groups, its part is returned however small.
    """
    columns = [np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in (
        ("first", np.uint64), ("second", np.uint64), ("third", np.uint64), ("n", np.uint32))]
    first, second, third, n = leaves(*columns[:3], columns[3].astype(np.int64))
    at = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
    pairs = first[at], second[at], np.zeros(len(at), np.uint64), np.add.reduceat(n, at)
    whole = (n >= least) & (third != 0)
    kept = (pairs[3] >= least) | groups.split(*pairs[:2])
    return pa.table({name: np.r_[long[whole], short[kept]].view(np.int64) for name, long, short in zip(
        ("first", "second", "third", "n"), (first, second, third, n), pairs)})


def score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * a * a / (left * right)), exact also where products pass 64 bits."""
    a, left, right = (x.cast("decimal(18,0)") for x in (a, left, right))
    return F.call_function("div", (a * a).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def count_phrases(texts: DataFrame, words: DataFrame, least: int, budget: int) -> DataFrame:
    """(first, second, third, a) of all phrases of two or three words with ``least`` occurrences or more."""
    groups = texts.sparkSession.sparkContext.broadcast(group_prefixes(words, budget))
    suffixes = texts.mapInArrow(lambda batches: deal_suffixes(batches, groups.value), SUFFIXES)
    found = suffixes.groupBy("suffix_group").applyInArrow(lambda table: build_subtree(table, groups.value, least), PHRASES)
    return found.groupBy("first", "second", "third").agg(F.sum("n").alias("a")).where(F.col("a") >= least)


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT,
                 most: int = PHRASES_PER_LANGUAGE, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """The strongest phrases of two and three words of every language.

    A phrase is cut in two where its parts predict each other least: with a, l and r the counts of the phrase and
    its parts, the score is floor(1,000,000 a a / (l r)), and the lowest-scoring cut counts, the first of equal ones.
    Phrases need ``least`` occurrences, and are dropped when a longer phrase holds half of them or more. Returns
    lang, rank, phrase, a, l, r, n (all words of the language) and score, ``most`` rows for each language
    at most, by score, a and phrase. A null text has no words, and a null language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = stage(texts.mapInArrow(count_words, COUNTED).groupBy("word", "lang", "spelling").agg(F.sum("n").alias("n")),
                  "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = stage(count_phrases(texts, words, least, budget), "phrases")

    frequent = words.where(F.col("n") >= least)
    pairs = stage(
        phrases.where("third = 0").select("first", "second", "a")
        .join(frequent.select(F.col("word").alias("first"), "lang", F.col("spelling").alias("one"), F.col("n").alias("n_one")), "first")
        .join(frequent.select(F.col("word").alias("second"), F.col("spelling").alias("two"), F.col("n").alias("n_two")), "second"),
        "pairs")
    triples = (phrases.where("third <> 0").join(pairs.withColumnRenamed("a", "a_left"), ["first", "second"])
               .join(pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("a_right"),
                                  F.col("two").alias("three"), F.col("n_two").alias("n_three")), ["second", "third"]))
    triples = stage(triples, "triples")
    longer = triples.select("first", "second", "a").union(triples.select("second", "third", "a")).groupBy(
        "first", "second").agg(F.max("a").alias("a_longer"))
    short = (pairs.join(longer, ["first", "second"], "left")
             .where(F.col("a_longer").isNull() | (100 * F.col("a_longer") < HELD_PERCENT * F.col("a")))
             .select("lang", F.concat_ws(" ", "one", "two").alias("phrase"), "a", F.col("n_one").alias("l"),
                     F.col("n_two").alias("r"), score(F.col("a"), F.col("n_one"), F.col("n_two")).alias("score")))
    early, late = score(F.col("a"), F.col("n_one"), F.col("a_right")), score(F.col("a"), F.col("a_left"), F.col("n_three"))
    long = triples.select(
        "lang", F.concat_ws(" ", "one", "two", "three").alias("phrase"), "a",
        F.when(early <= late, F.col("n_one")).otherwise(F.col("a_left")).alias("l"),
        F.when(early <= late, F.col("a_right")).otherwise(F.col("n_three")).alias("r"), F.least(early, late).alias("score"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    best = short.union(long).withColumn("part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most).join(F.broadcast(totals), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_phrase_mining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2,000 collocations of every language of the documents."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
