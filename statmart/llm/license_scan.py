r"""Find licence notices through a positional index of their rarest words.

The notices' words are counted over all documents. Of every notice's key
phrase, the two words that the fewest documents hold enter an index with their
positions. A document is looked up by its words: a hit on the rarest word says
where the notice would start, the second word must stand at its own place from
there, and then the whole key phrase must match word by word. Since every
place of a phrase holds its rarest word, none is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.shared import read_table

#: ASCII letters and digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence notice in lower case; ``phrase`` is the part that must be there word by word."""

    label: str
    phrase: str
    text: str = ""

    @property
    def words(self) -> list[str]:
        return (self.text or self.phrase).split()

    @property
    def key_words(self) -> list[str]:
        return self.phrase.split()

    @property
    def key_offset(self) -> int:
        n = len(self.key_words)
        return next(i for i in range(len(self.words)) if self.words[i:i + n] == self.key_words)


#: Short phrases that name a licence by themselves.
PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)

#: Opening words of common notices; the score says how much of a notice stands there.
NOTICES = (
    Notice("gpl", "gnu general public license", "licensed under the gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    Notice("mpl-2", "mozilla public license v 2", "subject to the terms of the mozilla public license v 2 0"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("bsd", "redistribution and use in source and binary forms",
           "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("apache-2", "distributed under the license is distributed on an as is basis",
           "software distributed under the license is distributed on an as is basis without warranties"),
)


def words_of(text: Column) -> Column:
    """Words of a text, A-Z lower-cased; a null text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def document_counts(docs: DataFrame, text: str, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of the notices stands; at most one row per such word is fetched."""
    held = F.array_distinct(F.filter(words_of(F.col(text)), lambda w: w.isin(vocabulary)))
    rows = docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    return {row["word"]: row["count"] for row in rows}


def rarest_positions(notice: Notice, counts: dict[str, int]) -> tuple[int, int]:
    """Positions, in the key phrase, of the word with the highest IDF and of the next one."""
    order = sorted(range(len(notice.key_words)), key=lambda i: (counts.get(notice.key_words[i], 0), i))
    return order[0], order[min(1, len(order) - 1)]


def find_notices(docs: DataFrame, text: str, notices: tuple[Notice, ...], counts: dict[str, int],
                 words: str = "words", places: str = "places") -> DataFrame:
    """Add the document's ``words`` and ``places``: (notice number, start of the phrase, score).

    ``score`` is the part of the notice's words found at their places around the phrase.
    """
    index: dict[str, list[Column]] = {}
    for number, notice in enumerate(notices):
        first, second = rarest_positions(notice, counts)
        index.setdefault(notice.key_words[first], []).append(F.struct(
            F.lit(number).alias("notice"), F.lit(first).alias("offset"),
            F.lit(notice.key_words[second]).alias("next_word"), F.lit(second).alias("next_offset"),
            F.lit(notice.key_offset).alias("key_offset"),
            F.array(*map(F.lit, notice.key_words)).alias("phrase"),
            F.array(*map(F.lit, notice.words)).alias("all_words")))
    postings = F.create_map(*[x for word, found in index.items() for x in (F.lit(word), F.array(*found))])

    found_words = F.col(words)
    hits = F.filter(F.transform(found_words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                    lambda h: h["word"].isin(list(index)))

    def look_up(hit: Column) -> Column:
        aligned = F.filter(F.element_at(postings, hit["word"]), lambda p: (hit["at"] >= p["offset"]) & (
            F.get(found_words, hit["at"] - p["offset"] + p["next_offset"]) == p["next_word"]))
        whole = F.filter(aligned, lambda p: F.slice(
            found_words, hit["at"] - p["offset"] + 1, F.size(p["phrase"])) == p["phrase"])
        return F.transform(whole, lambda p: F.struct(
            p["notice"].alias("notice"), (hit["at"] - p["offset"]).alias("start"),
            score(hit["at"] - p["offset"] - p["key_offset"], p["all_words"]).alias("score")))

    def score(start: Column, expected: Column) -> Column:
        same = F.filter(F.transform(expected, lambda w, i: F.when(start + i >= 0, F.get(found_words, start + i)) == w),
                        lambda equal: equal)
        return F.size(same) / F.size(expected)

    return docs.withColumn(words, words_of(F.col(text))).withColumn(places, F.flatten(F.transform(hits, look_up)))


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every whole text of the documents.

    Returns doc_id, n_words, n_base (places of the short phrases), first_word and
    last_word (their smallest and largest start, null without one), base_labels
    (of the short phrases), labels (of all notices) and score (of the notice
    found most fully; 0 without one). A null text is an empty one.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    notices = PHRASES + NOTICES
    counts = document_counts(docs, "text", sorted({w for n in notices for w in n.key_words}))
    found = find_notices(docs, "text", notices, counts).select("doc_id", F.size("words").alias("n_words"), "places")
    labels = F.array(*[F.lit(n.label) for n in notices])
    base = F.filter("places", lambda p: p["notice"] < len(PHRASES))

    def named(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: F.get(labels, p["notice"])))),
                            ",")

    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["start"])).cast("long").alias("last_word"),
        named(base).alias("base_labels"), named(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"))
