"""Find benchmark passages in training texts through a positional inverted index.

The index is a table of segments. A segment covers some documents and holds, for
every distinct word, the list of places where it stands. Segments are built
and searched independently, so a frequent word's postings never meet in one task.

A search takes short phrases of test words. In each segment it starts from the
phrase's rarest word and intersects the other words' lists, shifted by their
offsets, from the rarest on. What is left is an exact match if the words stand in a row,
or a proximity match if a few other words stand between them.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm import worker_cache
from statmart.llm.shared import read_table, stage
from statmart.llm.word_arrays import text_groups, words_of

PHRASE_WORDS = 10
#: Other words that may stand among a phrase's words in a proximity match.
SLACK = 2
#: Bytes of text in a segment; a longer text has one of its own.
SEGMENT_BYTES = 4 << 20
#: Bytes of test text searched for at once. More are searched in several passes over the index.
PASS_BYTES = 4 << 20
#: Places left free between documents, so that no phrase reaches over their border.
GAP = 64

#: All ASCII characters but digits and letters separate words.
BETWEEN_WORDS = np.zeros(256, bool)
BETWEEN_WORDS[:128] = True
BETWEEN_WORDS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False

SEGMENT = ("segment long, ids array<long>, n_words array<int>, words binary, ends binary, places binary")
MATCH = "segment long, row int, item long, start int, end int, exact boolean"


def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row number, id, text) to segments of the index.

    ``words`` has the distinct words' hashes in order, ``ends`` where each one's list ends, and ``places``
    all lists in a row.
    """
    worker_cache.drop()
    for batch in batches:
        for group in text_groups(batch.column(2), SEGMENT_BYTES):
            words = words_of(group, lower=True, between=BETWEEN_WORDS)
            order = np.argsort(words.hashes, kind="stable")
            hashes = words.hashes[order]
            lasts = np.flatnonzero(np.r_[hashes[1:] != hashes[:-1], len(hashes) > 0])
            places = (np.arange(len(order)) + words.text_of * GAP)[order]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(group.first, 1),
                 pa.ListArray.from_arrays(pa.array([0, group.last - group.first], pa.int32()),
                                          batch.column(1).slice(group.first, group.last - group.first)),
                 pa.array([words.counts.astype(np.int32)], pa.list_(pa.int32())),
                 *(pa.array([x.tobytes()], pa.binary()) for x in (
                     hashes[lasts], (lasts + 1).astype(np.uint32), places.astype(np.uint32)))],
                ["segment", "ids", "n_words", "words", "ends", "places"])


@dataclass
class Phrases:
    """Distinct phrases of one length: their words' hashes (phrase x word) and the items that hold each."""

    words: np.ndarray
    items: list[list[int | None]]


def phrases_of(items: list[tuple[int | None, str | None]], size: int = PHRASE_WORDS) -> list[Phrases]:
    """All runs of ``size`` words of the items; an item of fewer words is one phrase, one without words has none."""
    holders: dict[int, dict[bytes, dict]] = defaultdict(lambda: defaultdict(dict))
    column = pa.array([text for _, text in items], pa.string())
    for group in text_groups(column):
        words = words_of(group, lower=True, between=BETWEEN_WORDS)
        ends = np.cumsum(words.counts)
        for (item, _), end, n in zip(items[group.first:group.last], ends, words.counts):
            for start in range(end - n, end - min(n, size) + 1) if n else ():
                phrase = words.hashes[start:start + min(n, size)]
                holders[len(phrase)][phrase.tobytes()][item] = None
    return [Phrases(np.frombuffer(b"".join(found), np.uint64).reshape(-1, n), [list(x) for x in found.values()])
            for n, found in holders.items()]


class Segment:
    """Postings of one segment, as one sorted array of (word, place) pairs."""

    def __init__(self, words: bytes, ends: bytes, places: bytes):
        self.words = np.frombuffer(words, np.uint64)
        self.ends = np.r_[0, np.frombuffer(ends, np.uint32).astype(np.int64)]
        word = np.repeat(np.arange(len(self.words), dtype=np.int64), np.diff(self.ends))
        self.pairs = np.r_[word << 32 | np.frombuffer(places, np.uint32), np.int64(2**63 - 1)]

    def after(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The word's first place at or after ``place``; far away where there is none."""
        found = self.pairs[np.searchsorted(self.pairs, word << 32 | np.maximum(place, 0))]
        return np.where(found >> 32 == word, found & 0xFFFFFFFF, 2**40)

    def before(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The word's last place at or before ``place``; far away where there is none."""
        at = np.searchsorted(self.pairs, (word << 32) + place, "right") - 1
        found = self.pairs[np.maximum(at, 0)]
        return np.where((at >= 0) & (found >> 32 == word), found & 0xFFFFFFFF, -2**40)

    def matches(self, phrases: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase, first and last place of all matches with at most ``slack`` other words between."""
        n = phrases.shape[1]
        word = np.searchsorted(self.words, phrases)
        there = (self.words[np.minimum(word, len(self.words) - 1)] == phrases).all(axis=1) if len(self.words) \
            else np.zeros(len(phrases), bool)
        number, word = np.flatnonzero(there), word[there].astype(np.int64)
        lengths = self.ends[word + 1] - self.ends[word]
        rarest = np.argsort(lengths, axis=1, kind="stable")
        row = np.arange(len(word))

        # Every place of the rarest word is a candidate.
        offset = rarest[:, 0] if n else row
        counts = lengths[row, offset]
        of = np.repeat(row, counts)
        within = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        anchor = self.pairs[self.ends[word[row, offset]][of] + within] & 0xFFFFFFFF
        for k in range(1, n):  # a word of the phrase stands at its offset, or up to slack further away
            other = rarest[of, k]
            shift = other - offset[of]
            near = anchor + shift
            low, high = np.where(shift < 0, near - slack, near), np.where(shift < 0, near, near + slack)
            left = self.after(word[of, other], low) <= high
            of, anchor = of[left], anchor[left]

        # The tightest run of the words around a candidate takes each next word as close as possible.
        first, last = anchor.copy(), anchor.copy()
        for k in range(1, n):
            up, down = offset[of] + k, offset[of] - k
            last = np.where(up < n, self.after(word[of, np.minimum(up, n - 1)], last + 1), last)
            first = np.where(down >= 0, self.before(word[of, np.maximum(down, 0)], first - 1), first)
            left = last - first < n + slack
            of, anchor, first, last = of[left], anchor[left], first[left], last[left]
        return number[of], first, last


def search_segments(batches: Iterator[pa.RecordBatch], phrases: list[Phrases], slack: int) -> Iterator[pa.RecordBatch]:
    """Segments to matches: spans of words in a document (``row`` of its segment) that an item's phrases cover."""
    for batch in batches:
        for i in range(len(batch)):
            segment = Segment(*(batch.column(name)[i].as_buffer() for name in ("words", "ends", "places")))
            counts = batch.column("n_words")[i].values.to_numpy()
            begins = np.cumsum(counts) - counts + np.arange(len(counts)) * GAP
            found = set()
            for group in phrases:
                number, first, last = segment.matches(group.words, slack)
                row = np.searchsorted(begins, first, "right") - 1
                exact = last - first == group.words.shape[1] - 1
                starts = first - begins[row]
                for at, r, start, end, whole in zip(number.tolist(), row.tolist(), starts.tolist(),
                                                    (last - first + starts + 1).tolist(), exact.tolist()):
                    found.update((r, item is None, item or 0, whole, start, end) for item in group.items[at])
            merged: list[list] = []
            for r, missing, item, whole, start, end in sorted(found):
                if merged and merged[-1][:4] == [r, missing, item, whole] and start <= merged[-1][5]:
                    merged[-1][5] = max(end, merged[-1][5])
                else:
                    merged.append([r, missing, item, whole, start, end])
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column("segment")[i].as_py()] * len(merged), pa.int64()),
                 pa.array([m[0] for m in merged], pa.int32()),
                 pa.array([None if m[1] else m[2] for m in merged], pa.int64()),
                 pa.array([m[4] for m in merged], pa.int32()), pa.array([m[5] for m in merged], pa.int32()),
                 pa.array([m[3] for m in merged], pa.bool_())], ["segment", "row", "item", "start", "end", "exact"])


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Positional inverted index of all texts, written to shared storage. A null text has no words."""
    texts = docs.select(F.monotonically_increasing_id().alias("number"), F.col(key).cast("long").alias("id"),
                        F.col(text).alias("text"))
    return stage(texts.mapInArrow(index_segments, SEGMENT), "postings")


def find_passages(index: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text",
                  size: int = PHRASE_WORDS, slack: int = SLACK, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Where items stand in the indexed documents: (segment, row, item, start, end, exact).

    A match covers words ``start`` to ``end`` (exclusive) of a document. Items are
    taken in passes of about ``pass_bytes`` of text, each of which reads the index once; the
    phrases of one pass are sent to all tasks.
    """
    if size + slack >= GAP:
        raise ValueError(f"phrases with their slack must be shorter than {GAP} words")
    wanted = items.select(F.col(key).cast("long").alias("item"), F.col(text).alias("text")).distinct()
    total = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_passes = 1 + total // pass_bytes
    dealt = wanted.withColumn("pass", F.pmod(F.xxhash64("item", "text"), F.lit(n_passes)))
    spark, found = index.sparkSession, []
    for number in range(n_passes):
        rows = dealt.where(F.col("pass") == number).select("item", "text").collect()
        phrases = spark.sparkContext.broadcast(phrases_of([tuple(row) for row in rows], size))
        found.append(stage(index.mapInArrow(lambda batches, sent=phrases: search_segments(batches, sent.value, slack),
                                            MATCH), "matches"))
    matches = found[0]
    for more in found[1:]:
        matches = matches.union(more)
    return matches


def covered(spans: Column) -> Column:
    """How many words the sorted (start, end) spans cover; words in several spans count once."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("at"))
    return F.aggregate(spans, start, lambda done, span: F.struct(
        (done["n"] + F.greatest(span["end"] - F.greatest(span["start"], done["at"]), F.lit(0))).alias("n"),
        F.greatest(done["at"], span["end"]).alias("at")))["n"]


def contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """One row for every indexed document.

    Returns id, n_words, n_hit (words inside exact matches), items (ids of the exact matches, sorted as text), and
    near_items (ids of matches with other words between). Matches of an item without an id count as hits only.
    """
    docs = index.select("segment", F.posexplode(F.arrays_zip("ids", "n_words")).alias("row", "doc")).select(
        "segment", "row", "doc.*")
    spans = F.when(F.col("exact"), F.struct("start", "end"))
    item = F.col("item").cast("string")
    hits = matches.groupBy("segment", "row").agg(
        covered(F.array_sort(F.collect_list(spans))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), item))).alias("items"),
        F.array_sort(F.collect_set(F.when(~F.col("exact"), item))).alias("near_items"))
    none = F.array().cast("array<string>")
    return docs.join(hits, ["segment", "row"], "left").select(
        F.col("ids").alias("id"), F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"))


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark: ten words of an item in a row, or all of a shorter item.

    Returns doc_id, n_words, n_hit (words inside such passages), n_items and the SHA-256 of the items' ids, whether
    the document is contaminated, and the ids of items found with up to two other words between theirs.
    """
    index = build_index(read_table(spark, tables_dir, "documents"))
    found = contamination(index, find_passages(index, read_table(spark, tables_dir, "benchmark")))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join("near_items", ",").alias("near_items"))
