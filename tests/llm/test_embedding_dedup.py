"""Links and groups of embeddings against all-pairs cosines."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pytest

from statmart.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, limit=0.93):
    usable = [r for r in rows if r[1] is not None and r[2] is not None and None not in r[1]
              and np.isfinite(r[1]).all() and np.any(r[1])]
    links, group = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for label in {r[2] for r in usable}:
        ids = [r[0] for r in usable if r[2] == label]
        units = np.array([r[1] for r in usable if r[2] == label], np.float64)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        for i, j in np.argwhere(np.triu(units @ units.T >= limit, 1)):
            links[ids[i]] += 1
            links[ids[j]] += 1
            low, high = sorted((root(ids[i]), root(ids[j])))
            group[high] = low
    return {key: (links[key], root(key), root(key) == key) for key in links}


def made_up_vectors():
    """Made-up vectors: close and equal copies around some centres, and rows that can't be compared."""
    rng = np.random.default_rng(11)
    rows = [(rng.normal(size=16), i % 3) for i in range(300)]
    rows += [(rows[i % 7][0] + rng.normal(size=16) * 0.15, i % 7 % 3) for i in range(600)]
    rows += [rows[1]] * 200 + [(rows[2][0] * 1e-20, 2)]
    rows = [(v.astype(np.float32).tolist(), label) for v, label in rows]
    rows += [(None, 1), ([0.0] * 16, 1), ([1.0] * 15 + [None], 1), ([float("nan")] * 16, 1), (rows[0][0], None),
             ([float("inf")] * 16, 2)]
    order = rng.permutation(len(rows))
    return [(i, *rows[k]) for i, k in enumerate(order)]


@pytest.mark.parametrize("case", ["mid", "made up", "blocks", "empty"])
def test_links_match_brute_force(spark, mid_dir, folder_of, monkeypatch, case):
    if case == "mid":
        frame = spark.read.parquet(f"{mid_dir}/embeddings.parquet")
    else:
        frame = spark.createDataFrame(made_up_vectors() if case != "empty" else [], SCHEMA)
    if case == "blocks":
        monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 60)
        monkeypatch.setattr(embedding_dedup, "CENTRE_ROWS", 30)
    rows = embedding_dedup.run_embedding_dedup(spark, folder_of(embeddings=frame)).collect()
    expected = brute_force([tuple(r) for r in frame.select("vec_id", "embedding", "label").collect()])
    assert len(rows) == len(expected)
    found = {r.vec_id: tuple(r)[1:] for r in rows}
    true_links = sum(x[0] for x in expected.values())
    assert all(found[key][0] <= expected[key][0] for key in found)
    assert sum(x[0] for x in found.values()) >= 0.99 * true_links
    same = sum(found[key][1:] == expected[key][1:] for key in found)
    assert same >= 0.99 * len(found)


def rare_pairs(vectors, pairs, dimensions=64):
    """Made-up vectors of one label, and as many of them as ``pairs`` again at a cosine of 0.935."""
    rng = np.random.default_rng(5)
    units = rng.normal(size=(vectors, dimensions))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    aside = rng.normal(size=(pairs, dimensions))
    aside -= (aside * units[:pairs]).sum(axis=1, keepdims=True) * units[:pairs]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    rows = np.r_[units, 0.935 * units[:pairs] + (1 - 0.935 ** 2) ** 0.5 * aside]
    return [(i, row.tolist(), 1) for i, row in enumerate(rows)]


def test_rare_links_are_found(spark, folder_of):
    rows = rare_pairs(20_000, 300)
    folder = folder_of(embeddings=spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    found = {r.vec_id: r.component_id for r in embedding_dedup.run_embedding_dedup(spark, folder).collect()}
    assert sum(found[20_000 + i] == i for i in range(300)) >= 297
    assert all(found[i] == i for i in range(20_000))


def test_links_between_blocks_of_large_groups_are_found(spark, monkeypatch):
    """Groups of near copies and nothing else, in clusters of many blocks."""
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(6)
    middles = rng.normal(size=(10, 32))
    rows = [(i, 1, (middles[i % 10] + rng.normal(size=32) * 0.1).tolist()) for i in range(1500)]
    vectors = spark.createDataFrame(rows, "id long, label int, vector array<double>")
    found = embedding_dedup.near_duplicate_vectors(vectors).collect()
    expected = brute_force([(i, vector, label) for i, label, vector in rows])
    assert sum(r.n_links for r in found) >= 0.99 * sum(x[0] for x in expected.values())
    assert all(r.component_id == r.id % 10 for r in found)


def test_all_pairs_are_compared_where_the_graph_misses_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "OVERLAPS", ())
    rows = rare_pairs(700, 50, 16)
    vectors = spark.createDataFrame(rows, "id long, vector array<double>, label int")
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 200)
    expected = brute_force(rows)
    for r in embedding_dedup.near_duplicate_vectors(vectors).collect():
        assert (r.n_links, r.component_id) == expected[r.id][:2]


def test_many_vectors_are_linked_and_searched_at_once():
    """Made-up vectors with near copies: array operations on many rows, not several calls for each vector."""
    rng, n = np.random.default_rng(8), 2400
    vectors = rng.normal(size=(n, 64))
    vectors[2000:] = vectors[:400] + rng.normal(size=(400, 64)) * 0.2
    table = pa.table({
        "id": np.arange(n) * 3, "n": np.ones(n, np.int64), "vector": pa.array(vectors.tolist(), pa.list_(pa.float64())),
        "clusters": pa.array([[4]] * n, pa.list_(pa.int64())), "cluster": np.full(n, 4), "is_stored": np.ones(n, bool),
        "is_asked": np.ones(n, bool)})
    calls = 0

    def count(frame, event, argument):
        nonlocal calls
        calls += event in ("call", "c_call")

    sys.setprofile(count)
    try:
        linked = table.append_column("near", embedding_dedup.link_block(table)["near"])
        found = embedding_dedup.search_blocks(0.93, False)(linked)
    finally:
        sys.setprofile(None)
    units = embedding_dedup.unit_rows(table["vector"])
    assert found["links"].to_pylist() == ((units @ units.T >= 0.93).sum(axis=1) - 1).tolist()
    assert calls < 4 * n
