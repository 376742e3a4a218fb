"""Near-duplicate embeddings through a pruned neighbour graph.

Vectors of one label are dealt to overlapping clusters. Each cluster's task
links its vectors to near ones, leaving out a neighbour that another one
already covers, and the lists a vector gets in several clusters are joined.
Every vector is then searched from its cluster's medoid and some rows spread
over the cluster: greedily towards the vector, and once within range outwards
through all that is still near. What is found counts only with an exact cosine
at or above the limit. The result's recall is audited on vectors that have
links, as a comparison with all others shows. If it is too low the clusters
overlap more, and if that doesn't help, every pair of a label is compared.

Equal vectors form a class of which one is compared. Clusters that are too
large for one task are cut into blocks, and all pairs of blocks are searched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.llm.components import connected_components
from statmart.llm.shared import read_table, stage

#: Vectors drawn as cluster centres, over all labels; they are broadcast. A larger table has larger clusters.
MOST_CENTRES = 1 << 16
#: Vectors for each centre, and the most that are linked in one task.
CENTRE_ROWS, BLOCK_ROWS = 300, 3000
DEGREE, SLACK, BEAM = 16, 1.2, 16
#: Rows of a block from which a vector of another block is searched, and to which long links may lead.
STARTS = 256
#: The search goes on through vectors this much less similar than the limit.
RANGE_MARGIN = 0.08
#: Vectors audited first, and in all where the first have fewer links than ``AUDITED_LINKS``.
AUDITED, MOST_AUDITED, AUDITED_LINKS = 512, 8192, 300
LEAST_RECALL = 0.99
#: Clusters that a vector is dealt to: at first, and after an audit that failed.
OVERLAPS = (8, 16)
#: Cosines held at once.
CELLS = 1 << 22
#: Vectors that are linked or searched at once, and pairs compared at once.
STEP_ROWS, PAIRS = 256, 4096


def unit_rows(column) -> np.ndarray:
    """Vectors of a list column in double precision, scaled to length one."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.values.to_numpy(zero_copy_only=False)[column.offsets[0].as_py():column.offsets[-1].as_py()]
    rows = rows.reshape(len(column), -1).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (id, group, vector) that can be compared; a group has one label and one number of dimensions."""
    vector = F.col("vector").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite
                         & F.exists(vector, lambda x: x != 0)).select(
        "id", F.concat_ws(":", F.size(vector), F.col("label")).alias("group"), vector.alias("vector"))


def draw_centres(classes: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """For each group numbers and unit vectors of its centres: one for about ``CENTRE_ROWS`` vectors."""
    total = classes.count()
    share = min(1.0 / CENTRE_ROWS, MOST_CENTRES / 2 / max(total, 1))
    draw = F.pmod(F.xxhash64("id", F.lit("centre")), F.lit(1 << 30)) / float(1 << 30)
    rows = classes.where(draw < share).limit(MOST_CENTRES).select("group", "vector").toArrow()
    centres: dict[str, list[int]] = {}
    for i, group in enumerate(rows["group"].to_pylist()):
        centres.setdefault(group, []).append(i)
    return {g: (np.array(at), unit_rows(rows["vector"].take(at))) for g, at in centres.items()}


def cluster_writer(centres, overlap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, group, n, vector) with ``clusters``: the numbers of the nearest centres; 0 in a group without any."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, nearest = np.array(batch.column(1).to_pylist(), object), [[0]] * batch.num_rows
            for group in set(groups) & set(centres.value):
                rows, (numbers, units) = np.flatnonzero(groups == group), centres.value[group]
                for some in np.array_split(rows, len(rows) * len(units) // CELLS + 1):
                    cosines = unit_rows(batch.column(3).take(pa.array(some))) @ units.T
                    near = np.argpartition(-cosines, min(overlap, len(units)) - 1, axis=1)[:, :overlap]
                    for row, found in zip(some, numbers[near]):
                        nearest[row] = sorted(found.tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "clusters"])
    return write


def spread(rows: int) -> np.ndarray:
    """Up to ``STARTS`` row numbers at equal distances."""
    return np.unique(np.linspace(0, rows - 1, min(rows, STARTS)).astype(np.int64))


def prune(units: np.ndarray) -> np.ndarray:
    """Neighbours of each vector: the nearest, then the next that none chosen before is much nearer to; -1 fills up.

    Rows spread over the block are candidates too, so that groups of close vectors hang together.
    """
    units = units.astype(np.float32)
    distances = 1 - units @ units.T
    n, pool, far = len(units), min(len(units), 4 * DEGREE), spread(len(units))[::8]
    out = np.full((n, DEGREE), -1)
    for first in range(0, n, STEP_ROWS):
        own = distances[first:first + STEP_ROWS]
        rows = np.arange(len(own))
        near = np.argpartition(own, pool - 1, axis=1)[:, :pool]
        candidates = np.hstack([near, np.broadcast_to(far, (len(own), len(far)))])
        to_own = np.take_along_axis(own, candidates, axis=1)
        order = np.argsort(to_own, axis=1)
        candidates, to_own = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(to_own, order, axis=1)
        left = candidates != first + rows[:, None]
        for step in range(DEGREE):
            at = left.argmax(axis=1)
            best, some = candidates[rows, at], left[rows, at]
            if not some.any():
                break
            out[first + rows[some], step] = best[some]
            left &= (SLACK * distances.ravel()[best[:, None] * n + candidates] > to_own) & (candidates != best[:, None])
    return out


def link_block(table: pa.Table) -> pa.Table:
    """Neighbour lists within one block of a cluster."""
    ids, chosen = table["id"].to_numpy(), prune(unit_rows(table["vector"]))
    source, step = np.nonzero(chosen >= 0)
    target = chosen[source, step]
    # Links go both ways, so that every vector can be reached.
    both = np.unique(np.r_[source * len(ids) + target, target * len(ids) + source])
    bounds = np.searchsorted(both, np.arange(len(ids) + 1) * len(ids))
    return pa.table({"id": ids, "near": pa.ListArray.from_arrays(bounds.astype(np.int32), ids[both % len(ids)])})


def rows_of_lists(column: pa.ChunkedArray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as positions in ``ids``, all in a row, and where each list begins; ids not in it are left out."""
    column = column.combine_chunks()
    wanted, lengths = column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()
    order = np.argsort(ids)
    at = order[np.minimum(np.searchsorted(ids, wanted, sorter=order), len(ids) - 1)]
    known = ids[at] == wanted
    return at[known], np.r_[0, np.cumsum(known)][np.r_[0, np.cumsum(lengths)]]


def search(queries: np.ndarray, units: np.ndarray, lists: tuple[np.ndarray, np.ndarray], start: np.ndarray, beam: int,
           limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) with a cosine of ``limit`` or more, reached through the graph from each query's start rows."""
    (targets, bounds), n = lists, len(units)
    seen, best = np.zeros(len(queries) * n, bool), np.full((len(queries), beam), -1.0)
    around, found = np.unique(np.arange(len(queries))[:, None] * n + start), []
    while len(around):  # expand the best few of each query, and all within range
        seen[around] = True
        asked, rows = np.divmod(around, n)
        if not found and start.ndim == 1:
            cosines = (queries @ units[start].T).ravel()
        else:
            cosines = np.concatenate([np.einsum("ij,ij->i", queries[asked[i:i + PAIRS]], units[rows[i:i + PAIRS]])
                                      for i in range(0, len(around), PAIRS)])
        found.append(around[cosines >= limit])
        better = np.flatnonzero(cosines > best[asked, -1])
        better = better[np.lexsort((-cosines[better], asked[better]))]
        rank = np.arange(len(better)) - np.searchsorted(asked[better], asked[better])
        top, few = np.full_like(best, -1.0), better[rank < beam]
        top[asked[few], rank[rank < beam]] = cosines[few]
        best = -np.sort(-np.hstack([best, top]), axis=1)[:, :beam]
        fresh = np.flatnonzero(cosines >= np.minimum(best[:, -1], limit - RANGE_MARGIN)[asked])
        reached = np.zeros_like(seen)
        for some in np.array_split(fresh, len(fresh) * 8 * DEGREE // CELLS + 1):
            sizes = bounds[rows[some] + 1] - bounds[rows[some]]
            places = np.arange(sizes.sum()) + np.repeat(bounds[rows[some]] - np.cumsum(sizes) + sizes, sizes)
            reached[np.repeat(asked[some] * n, sizes) + targets[places]] = True
        around = np.flatnonzero(reached & ~seen)
    return np.divmod(np.concatenate(found), n)


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each row's smallest row known to hang together with it, after linking rows ``a`` with rows ``b``."""
    while True:
        joined, low = root.copy(), np.minimum(root[a], root[b])
        np.minimum.at(joined, root[a], low)
        np.minimum.at(joined, root[b], low)
        joined = joined[joined]
        if (joined == root).all():
            return root
        root = joined


def search_blocks(limit: float, compare_all: bool) -> Callable[[pa.Table], pa.Table]:
    """(id, links, root) of one pair of blocks: links counted for its queries, and what each vector hangs together with.

    With ``compare_all``, all rows are compared instead of searched, which misses nothing.
    """
    def run(table: pa.Table) -> pa.Table:
        stored, asked = (np.flatnonzero(table[c].to_numpy(zero_copy_only=False)) for c in ("is_stored", "is_asked"))
        ids, weights, units = table["id"].to_numpy(), table["n"].to_numpy(), unit_rows(table["vector"])
        clusters = table["clusters"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        here, links, root = table["cluster"][0].as_py(), np.zeros(len(ids), np.int64), np.arange(len(ids))
        if len(stored) and len(asked):
            block, position = units[stored], np.full(len(ids), -1)
            position[stored] = np.arange(len(stored))
            lists = rows_of_lists(table["near"].take(pa.array(stored)), ids[stored])
            medoid = np.argmax(block @ block.mean(axis=0))
            starts = np.union1d(spread(len(stored)), medoid)
            near_start = position[asked[0]] >= 0  # a vector of this block is near its neighbours already
            for first in range(0, len(asked), STEP_ROWS):
                rows = asked[first:first + STEP_ROWS]
                if compare_all:
                    query, found = np.nonzero(units[rows] @ block.T >= limit)
                elif near_start:
                    start = np.stack([position[rows], np.full(len(rows), medoid)], axis=1)
                    query, found = search(units[rows], block, lists, start, 1, limit)
                else:
                    query, found = search(units[rows], block, lists, starts, BEAM, limit)
                one, other = rows[query], stored[found]
                one, other = one[one != other], other[one != other]
                root = join_roots(root, one, other)
                # A pair that shares several clusters counts in the first of them.
                shared = (clusters[one][:, :, None] == clusters[other][:, None, :]).any(axis=2)
                counts = np.where(shared, clusters[one], np.iinfo(np.int64).max).min(axis=1) == here
                np.add.at(links, one[counts], weights[other[counts]])
        return pa.table({"id": ids, "links": links, "root": ids[root]})
    return run


def find_links(classes: DataFrame, limit: float, overlap: int | None) -> DataFrame:
    """Staged (id, links, root) of the staged classes (id, group, n, vector), for each pair of blocks they are in.

    Without an ``overlap``, a group is one cluster of which all pairs are compared.
    """
    centres = classes.sparkSession.sparkContext.broadcast(draw_centres(classes) if overlap else {})
    schema = "id long, group string, n long, vector array<double>, clusters array<long>"
    dealt = stage(classes.select("id", "group", "n", "vector").mapInArrow(cluster_writer(centres, overlap), schema)
                  .withColumn("cluster", F.explode("clusters")), "clusters")
    place = ["group", "cluster"]
    sizes = dealt.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    placed = dealt.join(F.broadcast(sizes), place).withColumn(  # a row per centre
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    graph = placed.select(*place, "block", "id", "vector").groupBy(*place, "block").applyInArrow(
        link_block, "id long, near array<long>")
    near = stage(graph.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "neighbours")

    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    pairs = F.array_distinct(F.concat(F.transform(others, lambda o: F.struct(F.col("block").alias("store"), o.alias("ask"))),
                                      F.transform(others, lambda o: F.struct(o.alias("store"), F.col("block").alias("ask")))))
    ready = (placed.join(near, "id", "left").withColumn("pair", F.explode(pairs))
             .withColumns({"is_stored": F.col("pair.store") == F.col("block"),
                           "is_asked": F.col("pair.ask") == F.col("block")}))
    return stage(ready.groupBy(*place, "pair").applyInArrow(
        search_blocks(limit, overlap is None), "id long, links long, root long"),
                 "found-links")


def count_true_links(classes: DataFrame, limit: float, audited: int) -> DataFrame:
    """Staged (id, true_links) of ``audited`` classes, drawn by hash and compared with all others."""
    drawn = classes.orderBy(F.xxhash64("id", F.lit("audit")), "id").limit(audited).select("id", "group", "vector").toArrow()
    by_group: dict[str, list[int]] = {}
    for i, group in enumerate(drawn["group"].to_pylist()):
        by_group.setdefault(group, []).append(i)
    ids = drawn["id"].to_numpy()
    asked = {g: (ids[at], unit_rows(drawn["vector"].take(at))) for g, at in by_group.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {group: np.zeros(len(keys), np.int64) for group, (keys, _) in asked.items()}
        for batch in batches:
            groups, own, counts = np.array(batch.column(1).to_pylist(), object), batch.column(0).to_numpy(), batch.column(2)
            for group, (keys, units) in asked.items():
                rows = np.flatnonzero(groups == group)
                for some in np.array_split(rows, len(rows) * len(keys) // CELLS + 1) if len(rows) else ():
                    near = unit_rows(batch.column(3).take(pa.array(some))) @ units.T >= limit
                    near &= own[some][:, None] != keys
                    totals[group] += counts.to_numpy()[some] @ near
        for group, (keys, _) in asked.items():
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(totals[group])], ["id", "true_links"])

    return stage(classes.select("id", "group", "n", "vector").mapInArrow(compare, "id long, true_links long")
                 .groupBy("id").agg(F.sum("true_links").alias("true_links")), "true-links")


def audited_links(classes: DataFrame, limit: float) -> DataFrame:
    """True links to measure the recall on; more vectors are compared where links are rare."""
    true = count_true_links(classes, limit, AUDITED)
    if (true.agg(F.sum("true_links")).first()[0] or 0) < AUDITED_LINKS:
        true = count_true_links(classes, limit, MOST_AUDITED)
    return true


def recall(true: DataFrame, found: DataFrame) -> float:
    """Part of the true links that was found; 1 if there are none."""
    sums = (true.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
            .agg(F.sum("true_links"), F.sum(F.least(F.coalesce("links", F.lit(0)), "true_links"))).first())
    return sums[1] / sums[0] if sums[0] else 1.0


def near_duplicate_vectors(vectors: DataFrame, limit: float = 0.93) -> DataFrame:
    """(id, n_links, component_id) for every row (id, label, vector).

    Only vectors with equal labels and dimensions are compared. Vectors that are
    null, zero or hold null or non-finite components, and those without a label,
    have no links. Rows with the same id are linked like any others.
    """
    usable = stage(usable_vectors(vectors), "vectors")
    classes = stage(usable.groupBy("group", "vector").agg(F.min("id").alias("id"), F.count("*").alias("n")), "classes")
    true = audited_links(classes, limit)
    for overlap in (*OVERLAPS, None):
        found = find_links(classes, limit, overlap)
        if overlap is None or recall(true, found) >= LEAST_RECALL:
            break
    members = stage(usable.join(classes.withColumnRenamed("id", "first"), ["group", "vector"]).select("id", "first", "n"),
                    "members")
    links = found.select(F.col("root").alias("a"), F.col("id").alias("b")).union(
        members.select(F.col("first").alias("a"), F.col("id").alias("b")))
    counts = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    linked = (members.join(counts, "first").select("id", (F.col("links") + F.col("n") - 1).alias("n_links"))
              .groupBy("id").agg(F.max("n_links").alias("n_links")))
    return (vectors.select("id").join(linked, "id", "left").join(connected_components(links).toDF("id", "component_id"),
                                                                "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id")
                    .alias("component_id")))


def run_embedding_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all embeddings, at a cosine of 0.93 or more: vec_id, n_links, component_id and kept."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    found = near_duplicate_vectors(vectors)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
