"""Near-duplicate groups against all-pairs brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from statmart.llm import minhash_dedup
from statmart.llm.word_arrays import text_groups, words_of


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force(docs, percent=85):
    """doc_id to (set size, smallest doc_id of the group)."""
    sets = [(key, shingles(text)) for key, text in docs if key is not None]
    group = {key: key for key, _ in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                common = len(x & y)
                if 100 * common >= percent * (len(x) + len(y) - common):
                    low, high = sorted((root(a), root(b)))
                    group[high] = low
    return Counter((key, len(s), root(key), root(key) == key) for key, s in sets)


def near_copies(n_groups, copies, seed):
    """Made-up texts: copies with a few words changed each, many close to the limit."""
    random.seed(seed)
    texts = []
    for _ in range(n_groups):
        words = [f"w{random.randrange(5000)}" for _ in range(random.choice([7, 60, 300]))]
        for _ in range(copies):
            changed = words[:]
            for _ in range(random.randrange(1 + len(words) // 50)):
                changed[random.randrange(len(words))] = f"x{random.randrange(10**6)}"
            texts.append(" ".join(changed))
    random.shuffle(texts)
    return texts


@pytest.mark.parametrize("case", ["small", "odd", "near", "empty"])
def test_groups_match_brute_force(spark, small_dir, odd_docs, folder_of, case):
    docs = {"small": lambda: spark.read.parquet(f"{small_dir}/documents.parquet"), "odd": lambda: odd_docs,
            "near": lambda: spark.createDataFrame(list(enumerate(near_copies(6, 40, 1))), "doc_id long, text string"),
            "empty": lambda: odd_docs.limit(0)}[case]()
    rows = minhash_dedup.run_minhash_dedup(spark, folder_of(documents=docs)).collect()
    expected = brute_force([(d.doc_id, d.text) for d in docs.collect()])
    assert Counter(tuple(r) for r in rows if r.doc_id is not None) == expected
    assert all(r.component_id is None and r.kept for r in rows if r.doc_id is None)


def test_one_document_of_each_group_stays(spark, odd_docs):
    kept = minhash_dedup.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    expected = [row[0] for row in brute_force([(d.doc_id, d.text) for d in odd_docs.collect()], 80) if row[3]]
    assert sorted(i for i in ids if i is not None) == sorted(expected) and ids.count(None) == 1


def test_sketches_estimate_similarity():
    pool = np.random.default_rng(3).integers(0, 2**63, 3000, dtype=np.uint64)
    for n, shift in ((1, 0), (3, 1), (40, 10), (2000, 300)):
        a, b = pool[:n], pool[shift:n + shift]
        found = minhash_dedup.sketch(np.r_[a, b], np.array([n, n]), 2000)
        assert not (found == minhash_dedup.EMPTY).any()
        assert np.mean(found[0] == found[1]) == pytest.approx((n - shift) / (n + shift), abs=0.05)


def test_words_match_a_regular_expression(odd_docs):
    texts = [r.text for r in odd_docs.collect()]
    column = pa.array(["cut off", *texts]).slice(1)
    for size in (1, 100, 1 << 20):
        counts, spans, hashes = [], [], {}
        for group in text_groups(column, size):
            words = words_of(group)
            counts += words.counts.tolist()
            for start, end, value in zip(words.starts, words.ends, words.hashes):
                word = bytes(group.data[start:end])
                spans.append(word)
                assert hashes.setdefault(word, value) == value
        expected = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for t in texts]
        assert counts == [len(x) for x in expected] and spans == [w for x in expected for w in x]
        assert len(set(hashes.values())) == len(hashes)
