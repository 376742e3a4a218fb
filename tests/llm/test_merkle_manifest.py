"""The Merkle manifest against a plain recursive tree."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from statmart.llm import merkle_manifest as manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc, text):
    fields = [None if v is None else str(v) for v in (doc.doc_id, doc.source, doc.lang, doc.n_chars, text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in fields])


def root_and_proofs(nodes):
    """Root of the nodes, and for each its siblings as (those to the left, those to the right) by level."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [slice(i, i + 3) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k, leaves in enumerate(under[run]):
                for leaf in leaves:
                    proofs[leaf].append((nodes[run][:k], nodes[run][k + 1:]))
        nodes, under = [digest(*nodes[run]) for run in runs], [sum(under[run], []) for run in runs]
    return nodes[0] if nodes else None, proofs


def brute_force(docs):
    """Rows that the manifest of ``docs`` must return."""
    groups = defaultdict(list)
    for doc in docs:
        groups[doc.source].append((doc.doc_id is not None, doc.doc_id or 0, leaf_of(doc, doc.text), doc))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [root_and_proofs([row[2] for row in sorted(groups[s], key=lambda r: r[:3])]) for s in order]
    root, tops = root_and_proofs([subroot for subroot, _ in trees])
    rows = []
    for source, (subroot, proofs), top in zip(order, trees, tops):
        for (_, _, leaf, doc), proof in zip(sorted(groups[source], key=lambda r: r[:3]), proofs):
            text = doc.text
            if text is not None and doc.doc_id is not None and zlib.crc32(str(doc.doc_id).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded = leaf_of(doc, text)
            for left, right in proof + top:
                folded = digest(*left, folded, *right)
            siblings = digest(*[x for left, right in proof + top for x in left + right])
            rows.append((doc.doc_id, leaf, subroot, root, siblings, folded, folded == root))
    return rows


@pytest.mark.parametrize("case", ["small", "odd", "single", "empty"])
def test_manifest_matches_a_plain_tree(spark, small_dir, odd_docs, folder_of, case):
    docs = {"small": lambda: spark.read.parquet(f"{small_dir}/documents.parquet"), "odd": lambda: odd_docs,
            "single": lambda: odd_docs.where("doc_id = 5").limit(1), "empty": lambda: odd_docs.limit(0)}[case]()
    # A column whose name the operator uses itself must do no harm.
    rows = manifest.run_merkle_manifest(spark, folder_of(documents=docs.withColumn("leaf", F.lit(1)))).collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, brute_force(docs.collect())))


def test_small_blocks_give_the_same_tree(spark):
    """Several tiers of builders, and trees that end with full and with broken runs."""
    sizes = {"a": 1, "b": 9, "c": 10, "d": 27, "e": 28, "f": 100, None: 82}
    records = [(tree, i, hashlib.sha256(f"{tree}{i}".encode()).digest()) for tree, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(records, "tree string, key long, leaf binary").withColumn("payload", F.struct("key"))
    root, found = manifest.build_manifest(df, levels=2)
    rows = found.withColumn("folded", manifest.fold(
        F.sha2(F.concat(F.coalesce("tree", F.lit("None")), F.col("payload.key").cast("string")), 256), F.col("steps"))).collect()
    order = sorted(sizes, key=lambda s: (s is not None, s or ""))
    subroots = {s: root_and_proofs([leaf.hex() for tree, _, leaf in records if tree == s])[0] for s in order}
    assert root == root_and_proofs([subroots[s] for s in order])[0]
    assert len(rows) == len(records) and {(r.tree, r.subroot) for r in rows} == set(subroots.items())
    assert all(r.folded == root for r in rows)


def test_places_follow_the_order_of_completion():
    for n in range(1, 90):
        for block in (0, 1):
            height = manifest.height_of(n, block, 4)
            nodes = [bytes([i]) * 32 for i in range(n)]
            log = manifest.build_log(nodes, height)
            for level in range(height + 1):
                places = manifest.log_places(level, np.arange(len(nodes)), n, height)
                assert [log[i] for i in places] == nodes
                nodes = [manifest.hashed(nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
            assert len(log) == places[-1] + 1
