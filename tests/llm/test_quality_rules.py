"""Quality rules against brute force, and the verdicts against held-out labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from statmart.llm import quality_rules
from statmart.llm.char_model import SYMBOL_BITS, fit


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


@pytest.mark.parametrize("case", ["small", "odd", "empty"])
def test_counts_match_brute_force(spark, small_dir, odd_docs, folder_of, case):
    docs = {"small": lambda: spark.read.parquet(f"{small_dir}/documents.parquet"), "odd": lambda: odd_docs,
            "empty": lambda: odd_docs.limit(0)}[case]()
    rows = quality_rules.run_quality_rules(spark, folder_of(documents=docs)).collect()
    assert Counter(tuple(r)[:7] for r in rows) == Counter((d.doc_id, *brute_force(d.text)) for d in docs.collect())
    assert not any(r.kept and r.base_failed for r in rows)


def test_verdicts_agree_with_labels(spark, mid_dir):
    """Nearly all documents labelled good stay, and a good part of the bad ones goes."""
    found = quality_rules.run_quality_rules(spark, mid_dir).where("not base_failed")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").where("quality is not null")
    kept = {r.quality: r.share for r in found.join(labels, "doc_id").groupBy("quality").agg(
        {"n_words": "count"}).join(found.where("kept").join(labels, "doc_id").groupBy("quality").count(), "quality")
        .selectExpr("quality", "count / `count(n_words)` as share").collect()}
    assert kept[1] >= 0.99 and kept[0] <= 0.6


def test_copies_leave_other_verdicts(spark, mid_dir):
    """Copies of one text, more than all other documents of its language, change no verdict."""
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    before = {r.row_hash: r for r in quality_rules.judge_texts(docs).collect()}
    copied = next(r for r in sorted(before.values(), key=lambda r: r.key) if r.lang == "fr" and r.kept)
    copies = docs.where(F.col("doc_id") == copied.key).limit(1).crossJoin(spark.range(2000)).drop("id")
    after = {r.row_hash: r for r in quality_rules.judge_texts(docs.union(copies)).collect()}
    assert {key: r.kept for key, r in after.items()} == {key: r.kept for key, r in before.items()}
    assert all(r.score == pytest.approx(before[key].score) for key, r in after.items())


def test_small_languages_keep_their_documents(spark, mid_dir):
    """Two documents that score differently stay, both beside larger languages and alone."""
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    good = docs.join(spark.read.parquet(f"{mid_dir}/labels.parquet").where("quality = 1"), "doc_id", "left_semi")
    kept = quality_rules.judge_texts(docs).where("kept and lang = 'fr'").select(F.col("key").alias("doc_id"))
    pair = good.join(kept, "doc_id", "left_semi").dropDuplicates(["text"]).orderBy("doc_id").limit(2)
    few = spark.createDataFrame(pair.withColumn("lang", F.lit("xx")).collect(), docs.schema)
    for corpus in (few, docs.where("lang != 'fr'").union(few)):
        found = quality_rules.judge_texts(corpus).where("lang = 'xx'").collect()
        assert len({r.score for r in found}) == 2 and all(r.kept for r in found)


def test_rejected_documents_go(spark, odd_docs):
    good = quality_rules.keep_good_texts(odd_docs)
    assert good.columns == odd_docs.columns
    assert all(not brute_force(r.text)[-1] for r in good.collect())


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(5)
    keys, counts = np.unique((rng.integers(0, 12, (5000, 4)) ** 2 % 64 << np.arange(0, 24, 6)).sum(1),
                             return_counts=True)
    model = fit(keys, counts)
    for context in [*model.contexts[3][0][:20], 2**18 - 1]:
        following = np.uint32(context) << np.uint32(SYMBOL_BITS) | np.arange(64, dtype=np.uint32)
        assert model.probability(following).sum() == pytest.approx(1.0)
