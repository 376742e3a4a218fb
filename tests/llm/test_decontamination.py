"""Benchmark passages in documents, against a search word by word."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from statmart.llm import decontamination


def words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, size=10):
    """(doc_id, n_words, n_hit, ids of the items found) of every document."""
    phrases = defaultdict(set)
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - size + 1) if found else 0):
            phrases[tuple(found[i:i + size])].add(item)
    lengths = {len(p) for p in phrases}
    rows = []
    for doc, text in docs:
        found, hit, held = words(text), set(), set()
        for n in lengths:
            for i in range(len(found) - n + 1):
                if by := phrases.get(tuple(found[i:i + n])):
                    hit.update(range(i, i + n))
                    held |= by
        rows.append((doc, len(found), len(hit), sorted(str(x) for x in held if x is not None)))
    return rows


def near_matches(text, phrase, slack):
    """Whether the phrase's words stand in order with 1 to ``slack`` other words between."""
    found = words(text)

    def last_places(i, k):
        if k == len(phrase):
            return {i - 1}
        return {end for j in range(i, min(i + slack + 1 if k else len(found), len(found))) if found[j] == phrase[k]
                for end in last_places(j + 1, k + 1)}

    return any(0 < end - i + 1 - len(phrase) <= slack for i in range(len(found)) if found[i] == phrase[0]
               for end in last_places(i + 1, 1))


#: Made-up items: shorter than a phrase, repeated, without words, without an id.
ODD_ITEMS = [(1, "quick brown FOX"), (2, "the lazy dog and runs away from it the quick brown fox"), (2, "same line other"),
             (10, "same-line; other line"), (10, "same-line; other line"), (3, ""), (4, None), (5, "--- ..."), (None, "emoji"),
             (6, "word " * 25), (7, "x")]


@pytest.mark.parametrize("case", ["small", "odd", "no documents", "no items"])
def test_hits_match_brute_force(spark, small_dir, odd_docs, folder_of, case):
    docs, items = odd_docs, spark.createDataFrame(ODD_ITEMS, "item_id long, text string")
    if case == "small":
        docs, items = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    docs = docs.limit(0) if case == "no documents" else docs
    items = items.limit(0) if case == "no items" else items
    # A column whose name the operator uses itself must do no harm.
    rows = decontamination.run_decontamination(spark, folder_of(
        documents=docs.withColumn("segment", F.lit("x")), benchmark=items.withColumn("item", F.lit(0)))).collect()
    expected = [(doc, n, hit, len(held), hashlib.sha256(",".join(held).encode()).hexdigest(), hit > 0)
                for doc, n, hit, held in brute_force([(d.doc_id, d.text) for d in docs.collect()],
                                                     [(i.item_id, i.text) for i in items.collect()])]
    assert sorted(map(repr, (tuple(r)[:6] for r in rows))) == sorted(map(repr, expected))
    if case == "small":
        assert any(r.contaminated for r in rows)


def test_few_frequent_words_in_many_segments_and_passes(spark, monkeypatch):
    """Made-up texts of a few words, so that every phrase has many candidates, repeats and overlaps."""
    random.seed(5)
    texts = [" ".join(random.choices("abcdef", [9, 5, 3, 2, 1, 1], k=random.randrange(60))) for _ in range(300)]
    items = [(i, " ".join(random.choices("abcdef", [9, 5, 3, 2, 1, 1], k=random.choice([3, 5, 8])))) for i in range(40)]
    monkeypatch.setattr(decontamination, "SEGMENT_BYTES", 500)
    index = decontamination.build_index(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    table = spark.createDataFrame(items, "item_id long, text string")
    matches = decontamination.find_passages(index, table, size=5, pass_bytes=200)
    rows = {r.id: r for r in decontamination.contamination(index, matches).collect()}
    for doc, n, hit, held in brute_force(enumerate(texts), items, size=5):
        assert (rows[doc].n_words, rows[doc].n_hit, rows[doc]["items"]) == (n, hit, held)


def test_proximity_matches(spark):
    """Made-up passages with words put in between, at one place and at several."""
    phrase = [f"w{i}" for i in range(10)]
    texts = [" ".join(phrase), "x w0 w1 new w2 w3 w4 w5 w6 w7 w8 w9", "w0 w1 new w2 w3 w4 w5 w6 w7 new w8 w9 y",
             "w0 a b c w1 w2 w3 w4 w5 w6 w7 w8 w9", "w0 w1 w2 w3 w4 w5 w6 w7 w8", "w9 w8 w7 w6 w5 w4 w3 w2 w1 w0",
             "w0 w0 w1 w2 w3 w3 w4 w5 w6 w7 w8 w9"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    index = decontamination.build_index(docs)
    found = decontamination.contamination(index, decontamination.find_passages(
        index, spark.createDataFrame([(7, " ".join(phrase))], "item_id long, text string"))).collect()
    assert {r.id for r in found if r["items"]} == {0}
    near = {r.id for r in found if r.near_items == ["7"]}
    assert near == {i for i, text in enumerate(texts) if near_matches(text, phrase, 2)} == {1, 2, 6}
