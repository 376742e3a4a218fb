"""Mined phrases against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from statmart.llm import phrase_mining


def brute_force(docs, least=10, most=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in candidates.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    held[part] = max(held[part], a)
        scored = []
        for p, a in candidates.items():
            if len(p) == 3 or 100 * held[p] < 50 * a:
                cuts = [(10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                value, k = min(cuts)
                scored.append((-value, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        rows += [(lang, i, phrase.decode(), -a, left, right, totals[lang], -value)
                 for i, (value, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1)]
    return rows


@pytest.mark.parametrize("case", ["small", "odd", "empty"])
def test_phrases_match_plain_counts(spark, small_dir, odd_docs, folder_of, case):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet") if case == "small" else odd_docs
    docs = docs.limit(0) if case == "empty" else docs
    # A column whose name the operator uses itself must do no harm.
    rows = phrase_mining.run_phrase_mining(spark, folder_of(documents=docs.withColumn("word", F.lit("x")))).collect()
    assert sorted(map(tuple, rows)) == sorted(brute_force([(d.lang, d.text) for d in docs.collect()]))


@pytest.mark.parametrize("budget", [50, 3000])
def test_small_groups_give_the_same_phrases(spark, monkeypatch, budget):
    """Made-up texts in which one pair of words is a third of all, so that groups are divided at every depth."""
    random.seed(2)
    texts = []
    for _ in range(200):
        words = []
        while len(words) < 60:
            words += ["hot", "pair"] if random.random() < 0.3 else [f"w{int(random.expovariate(0.2))}"]
            words[-1] += random.choice(["", "", "", "", ".", ",", "\n"])
        texts.append((random.choice(["en", "fr", None]), " ".join(words)))
    monkeypatch.setattr(phrase_mining, "TEXT_BYTES", 4000)
    monkeypatch.setattr(phrase_mining, "WORDS_AT_ONCE", 300)
    docs = spark.createDataFrame(texts, "lang string, text string")
    rows = phrase_mining.mine_phrases(docs, most=50, budget=budget).collect()
    assert sorted(map(tuple, rows)) == sorted(brute_force(texts, most=50))


def test_scores_are_exact(spark):
    big = 3 * 10**12 + 7
    cases = [(10, 10, 10), (1, 3, 3), (big, big, big + 1), (big - 1, 2 * big, 5 * big), (10**9, 10**12, 10**15)]
    found = spark.createDataFrame(cases, "a long, l long, r long").select(
        "a", "l", "r", phrase_mining.score(F.col("a"), F.col("l"), F.col("r")).alias("score")).collect()
    assert {tuple(r) for r in found} == {(a, x, y, 10**6 * a * a // (x * y)) for a, x, y in cases}
