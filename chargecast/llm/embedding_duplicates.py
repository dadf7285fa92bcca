"""Near-duplicate vectors by NN-descent.

Equal vectors count as one, with a number of copies. A graph links every vector to some near
neighbours. It is seeded by groups of vectors that lie on the same sides of random hyperplanes, and
refined by comparing neighbours of neighbours: whoever shares a neighbour is likely near.

Neighbours over the threshold are links, and links join vectors to groups. In a dense region a list
soon holds nothing but members of its own group, and can't show what lies beyond. Such a list is
enlarged: it gets as many places again for the nearest vectors of other groups. Descents go on until
one of them joins no more groups.

Each group is then compared in whole, in blocks of bounded size, to count its links. At the end the
links of a sample of vectors are counted against all vectors; while too many of these lack a link, all
lists double and the descents go on.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .blocks import block_cells, map_groups, pairs_of_cell
from .graph import connected_components, rekeyed, stored

MIN_COSINE = 0.98
NEIGHBOURS = 8

# Random groups of each vector at the start, and those added to every descent.
TREES = 8
MORE_TREES = 2

# Vectors that are compared at a time, in a random group or around a common neighbour.
GROUP_ROWS = 128
BLOCK_ROWS = 512

AUDITED = 256
MIN_RECALL = 0.99
# Cosines so near the threshold may fall on either side of it, by the order of the sum.
ROUNDING = 1e-9

_VALID = "vec_id long, part long, vector binary"
_NEAR = "vec_id long, near_id long, cosine double, inside boolean"


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length one, as doubles; invalid ones are left out. ``part``: label and dimension."""
    for batch in batches:
        ids, parts, vectors = [], [], []
        for vec_id, label, items in zip(*(batch.column(c) for c in ("vec_id", "label", "embedding"))):
            values = np.array(items.as_py() or [], dtype=np.float64)  # a null component becomes NaN
            top = np.abs(values).max() if len(values) else 0.0
            if np.isfinite(top) and top > 0:
                values = values / top
                ids.append(vec_id.as_py())
                parts.append(label.as_py() * 65_536 + len(values))
                vectors.append((values / np.sqrt(values @ values)).tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(parts, pa.int64()), pa.array(vectors, pa.binary())],
            ["vec_id", "part", "vector"])


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table.column("vector").to_pylist()
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


def _sides(trees: int, depth: int, seed: int):
    """(group, vec_id, vector) for every vector and tree: the sides of ``depth`` hyperplanes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            parts = batch.column("part").to_numpy()
            for part in np.unique(parts):
                rows = table.filter(pa.array(parts == part))
                matrix = _matrix(rows)
                for tree in range(trees):
                    planes = np.random.default_rng((seed, tree, matrix.shape[1])).normal(size=(matrix.shape[1], depth))
                    code = (matrix @ planes > 0) @ (1 << np.arange(depth, dtype=np.int64))
                    group = (code * trees + tree) * np.int64(1_000_003) ^ (int(part) * 0x9E3779B1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(group), rows.column("vec_id").combine_chunks()], ["hub", "vec_id"])

    return run


def _nearest(neighbours: int):
    """The nearest vectors to each row of a hub: some of its own group, and as many of other groups."""

    def work(table: pa.Table) -> pa.RecordBatch | None:
        ids, first = np.unique(table.column("vec_id").to_numpy(), return_index=True)
        if len(ids) < 2:
            return None
        matrix, components = _matrix(table)[first], table.column("component").to_numpy()[first]
        cosines = matrix @ matrix.T
        np.fill_diagonal(cosines, -np.inf)
        same = components[:, None] == components[None, :]
        k = min(neighbours, len(ids) - 1)
        found = []
        for inside in (True, False):
            ranks = np.where(same == inside, cosines, -np.inf)
            best = np.argpartition(-ranks, k - 1, axis=1)[:, :k].ravel()
            rows = np.repeat(np.arange(len(ids)), k)
            real = np.isfinite(ranks[rows, best])
            found.append((ids[rows[real]], ids[best[real]], cosines[rows[real], best[real]], np.full(real.sum(), inside)))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)],
                                          ["vec_id", "near_id", "cosine", "inside"])

    return work


def _compared(members: DataFrame, vectors: DataFrame, groups: DataFrame, neighbours: int) -> DataFrame:
    """Compare the members (hub, vec_id, fresh) of hubs with any fresh one; large hubs in random parts of GROUP_ROWS."""
    sizes = rekeyed(members.groupBy("hub").agg(F.count(F.lit(1)).alias("n"), F.max("fresh").alias("any")).where(
        "n > 1 AND any").drop("any"), "hub")
    met = rekeyed(members.select("hub", "vec_id"), "hub").join(sizes, "hub").withColumn("deal", F.pmod(
        F.xxhash64("vec_id", "hub"), F.ceil(F.col("n") / GROUP_ROWS)))
    return map_groups(met.join(vectors.join(groups, "vec_id"), "vec_id").select(
        "hub", "deal", "part", "vec_id", "component", "vector"), ["hub", "deal", "part"], _nearest(neighbours), _NEAR)


def _depth(vectors: DataFrame) -> int:
    """Hyperplanes that cut the largest part into groups of half of GROUP_ROWS on average."""
    largest = vectors.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    return max(1, ceil(log2(max(2, largest / GROUP_ROWS * 2))))


def _around(graph: DataFrame) -> DataFrame:
    """Every vector as a hub, with its neighbours and those that it is a neighbour of."""
    ways = F.array(*[F.struct(F.col(hub).alias("hub"), F.col(member).alias("vec_id"), fresh.alias("fresh"))
                     for hub, member, fresh in (("vec_id", "near_id", F.col("fresh")), ("near_id", "vec_id", F.col("fresh")),
                                                ("vec_id", "vec_id", F.lit(False)))])
    return graph.select(F.inline(ways)).groupBy("hub", "vec_id").agg(F.max("fresh").alias("fresh"))


def descend(graph: DataFrame | None, groups: DataFrame, vectors: DataFrame, seeds: DataFrame, neighbours: int) -> DataFrame:
    """Refine the graph once, by comparing neighbours of neighbours and the members of the groups ``seeds``.

    The graph (vec_id, near_id, cosine, inside, fresh) holds up to ``neighbours`` vectors of the own
    group and as many others for each vector; ``fresh`` marks what the last descent changed, and only
    hubs with such changes are compared again.
    """
    members = seeds.withColumn("fresh", F.lit(True))
    if graph is not None:
        members = members.unionByName(_around(graph))
    near = _compared(members, vectors, groups, neighbours).withColumn("fresh", F.lit(True))
    if graph is not None:
        # Groups have grown since these neighbours were found.
        own = groups.select("vec_id", F.col("component").alias("own"))
        other = groups.select(F.col("vec_id").alias("near_id"), F.col("component").alias("other"))
        inside = F.col("own") == F.col("other")
        near = near.unionByName(graph.join(own, "vec_id").join(other, "near_id").select(
            "vec_id", "near_id", "cosine", inside.alias("inside"), (F.col("inside") != inside).alias("fresh")))
    near = near.groupBy("vec_id", "near_id").agg(*[how(c).alias(c) for c, how in (
        ("cosine", F.max), ("inside", F.max), ("fresh", F.min))])
    order = Window.partitionBy("vec_id", "inside").orderBy(F.desc("cosine"), "near_id")
    return stored(near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= neighbours).drop("place"),
                  "neighbours")


def join_groups(groups: DataFrame, graph: DataFrame, linked: Column) -> tuple[DataFrame, bool]:
    """Join the groups (vec_id, component) between which the graph holds links; whether there were any."""
    own = groups.select("vec_id", F.col("component").alias("a"))
    other = groups.select(F.col("vec_id").alias("near_id"), F.col("component").alias("b"))
    bridges = stored(graph.where(~F.col("inside") & linked).join(own, "vec_id").join(other, "near_id").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "bridges")
    if bridges.isEmpty():
        return groups, False
    joined = connected_components(bridges).select(F.col("id").alias("component"), F.col("component").alias("joined"))
    return stored(rekeyed(rekeyed(groups, "component").join(rekeyed(joined, "component"), "component", "left"), "component").select(
        "vec_id", F.coalesce("joined", "component").alias("component")), "groups"), True


def _link_counts(min_cosine: float):
    def work(table: pa.Table) -> pa.RecordBatch | None:
        matrix = _matrix(table)
        links = pairs_of_cell(table) & (matrix @ matrix.T >= min_cosine)
        copies = table.column("copies").to_numpy()
        return pa.RecordBatch.from_arrays(
            [table.column("vec_id").combine_chunks(), pa.array(copies @ links + links @ copies, pa.int64())],
            ["vec_id", "n_links"])

    return work


def count_links(groups: DataFrame, vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Links (vec_id, n_links) of each vector to other ones of its group, copies of these included."""
    sizes = rekeyed(groups.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "component")
    cells = block_cells(rekeyed(groups, "component").join(sizes, "component"), F.ceil(F.col("n") / BLOCK_ROWS),
                        "vec_id").drop("n")
    counted = map_groups(cells.join(vectors, "vec_id"), ["component", "cell_i", "cell_j"],
                         _link_counts(min_cosine), "vec_id long, n_links long")
    return stored(counted.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")), "links")


def _audit(vectors: DataFrame, counted: DataFrame, min_cosine: float) -> float:
    """Share of AUDITED vectors, of those with links, whose links were all found, by comparing these with all vectors.

    All links within a component are counted, so a vector lacks some only if its component lacks vectors.
    """
    asked = vectors.orderBy(F.xxhash64("vec_id", F.lit(3))).limit(AUDITED).collect()
    by_part: dict[int, list] = {}
    for row in asked:
        by_part.setdefault(row["part"], []).append(row)
    queries = {part: ([r["vec_id"] for r in rows], np.stack([np.frombuffer(r["vector"], np.float64) for r in rows]))
               for part, rows in by_part.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table, parts = pa.Table.from_batches([batch]), batch.column("part").to_numpy()
            for part, (ids, asked_vectors) in queries.items():
                rows = table.filter(pa.array(parts == part))
                if rows.num_rows:
                    links = rows.column("copies").to_numpy() @ (_matrix(rows) @ asked_vectors.T >= min_cosine + ROUNDING)
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(links, pa.int64())],
                                                     ["vec_id", "links"])

    true = vectors.mapInArrow(run, "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links")).join(
        vectors.select("vec_id", "copies"), "vec_id").withColumn("links", F.col("links") - F.col("copies"))
    whole = F.coalesce("n_links", F.lit(0)) >= F.col("links")
    share = true.where("links > 0").join(counted, "vec_id", "left").agg(F.avg(whole.cast("int"))).first()[0]
    return 1.0 if share is None else share


def embedding_duplicates(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link the vectors of equal labels with a cosine of ``min_cosine`` or more.

    ``embeddings`` needs ``vec_id`` (long, unique), ``label`` (integer) and ``embedding`` (array of
    numbers); other columns are ignored. Returns a row per input row: vec_id, n_links (vectors linked
    directly), component_id (smallest vec_id reachable over links) and kept (true for the vector with
    that id).

    Rows with a null label, and vectors that are null, empty or zero or hold null or non-finite
    components, are linked with nothing, and so are vectors of different lengths. Rows with a null
    vec_id are kept, with a null component. A repeated vec_id counts as one vector.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    valid = stored(rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").dropDuplicates(
        ["vec_id"]).mapInArrow(_unit_vectors, _VALID).withColumns({
            "key_a": F.xxhash64("part", "vector"), "key_b": F.xxhash64(F.lit(1), "part", "vector")}), "valid")
    first = valid.groupBy("key_a", "key_b").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    members = stored(rekeyed(valid.select("vec_id", "key_a", "key_b"), "key_a").join(
        rekeyed(first, "key_a"), ["key_a", "key_b"]).select("vec_id", "first_id", "copies"), "copies")
    vectors = stored(valid.select("vec_id", "part", "vector").join(
        members.where("vec_id = first_id").select("vec_id", "copies"), "vec_id"), "vectors")

    depth, neighbours, turn = _depth(vectors), NEIGHBOURS, 0
    groups, graph = vectors.select("vec_id", F.col("vec_id").alias("component")), None
    while True:
        growing = True
        while growing or turn < 2:
            trees = MORE_TREES if turn else TREES
            seeds = vectors.mapInArrow(_sides(trees, depth, turn), "hub long, vec_id long")
            graph = descend(graph, groups, vectors, seeds, neighbours)
            groups, growing = join_groups(groups, graph, F.col("cosine") >= min_cosine)
            turn += 1
        counted = count_links(groups, vectors, min_cosine)
        if _audit(vectors, counted, min_cosine) >= MIN_RECALL:
            break
        neighbours *= 2
    found = rekeyed(members, "first_id").join(rekeyed(groups.join(counted, "vec_id", "left").withColumnRenamed(
        "vec_id", "first_id"), "first_id"), "first_id").select(
        "vec_id", "component", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(True)).alias("kept"))
