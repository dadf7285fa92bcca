"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

1. Every document becomes the set of its distinct word shingles and a sketch of it. The sketch is
   filled in rounds: each round throws all shingles into random bins and an empty bin keeps the
   smallest hash that lands in it; later rounds throw them at one given bin each, so that after at
   most twice as many rounds as bins every coordinate is filled (Dahlgaard, Knudsen and Thorup,
   2017). Two sketches agree in a coordinate with the probability of the sets' Jaccard similarity,
   with the concentration of independent samples.
2. Documents with equal sets are one class from here on, whatever their number.
3. Sketches are cut into bands; classes that share a band meet, in blocks of bounded size, where
   whole sketches are compared. Only a spanning forest of the likely links leaves a block.
4. Within the groups that this forest connects, full shingle sets are compared, again in blocks,
   and pairs at or over the threshold become links.
5. Connected components of the links are the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import block_cells, map_groups, pairs_of_cell, spanning_edges
from .graph import connected_components, rekeyed, stored
from .words import WordGroup, mix, span_hashes, word_groups

SHINGLE_WORDS = 5
MIN_PERCENT = 85

# 20 bands of 5 coordinates: two sets with a similarity of 0.85 share no band once in 120,000 times.
BANDS = 20
BAND_WIDTH = 5
SKETCH_SIZE = BANDS * BAND_WIDTH

# The share of equal coordinates has a standard deviation of 0.036 at a similarity of 0.85; likely
# links may fall short of the threshold by five of these.
SLACK = 0.18

# Rows of a block in which sketches, or full sets, are compared with each other; and the shingles it may hold.
SKETCH_BLOCK = 512
SET_BLOCK = 256
SET_BLOCK_SHINGLES = 2_000_000

_SKETCH_SCHEMA = "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>, sketch binary"


def shingle_sets(words: WordGroup, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each row's word shingles.

    A row with fewer words than a shingle has its whole sequence as its only one; a row without
    words has none.
    """
    counts = np.diff(words.bounds)
    hashes, rows = words.windows(width)
    at = np.searchsorted(rows, np.arange(len(counts) + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(at, at[1:])]
    for r in np.flatnonzero((counts > 0) & (counts < width)):
        sets[r] = span_hashes(words.hashes[words.bounds[r]:words.bounds[r + 1]], np.array([0]), counts[r:r + 1])
    return sets


def sketch_sets(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Fast similarity sketches, a row of ``size`` 64-bit values per set; sets may not be empty."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(len(sets) * size, empty, dtype=np.uint64)
    items = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * size):
        hashes = mix(items + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        bins = (hashes % np.uint64(size)).astype(np.int64) if turn < size else turn - size
        cells = rows * size + bins
        free = out[cells] == empty
        np.minimum.at(out, cells[free], hashes[free])
        unfilled = (out.reshape(-1, size) == empty).any(axis=1)
        if not unfilled.any():
            break
        left = unfilled[rows]
        items, rows = items[left], rows[left]
    return out.reshape(-1, size)


def _band_keys(sketches: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(sketches), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(sketches), band + 1, dtype=np.uint64)
        for column in range(band * BAND_WIDTH, (band + 1) * BAND_WIDTH):
            key = mix(key ^ sketches[:, column])
        keys[:, band] = key
    return keys


def _sketch_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_groups(batch.column(1), lower=True):
                sets = shingle_sets(words, width)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                key_a, key_b = (np.array([mix(s ^ np.uint64(seed)).sum(dtype=np.uint64) for s in sets], np.uint64)
                                for seed in (0x1234567, 0x89ABCDEF))
                bands = np.zeros((len(sets), BANDS), dtype=np.uint64)
                sketches = np.zeros((len(sets), SKETCH_SIZE), dtype=np.uint64)
                if len(full):
                    sketches[full] = sketch_sets([sets[r] for r in full], SKETCH_SIZE)
                    bands[full] = _band_keys(sketches[full])
                offsets = pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(words.first, len(sets)), pa.array(sizes, pa.int64()),
                    pa.array(key_a.view(np.int64)), pa.array(key_b.view(np.int64)),
                    pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64).ravel())),
                    pa.array([s.tobytes() for s in sketches.astype(np.uint8)], pa.binary()),
                ], ["doc_id", "n_shingles", "key_a", "key_b", "bands", "sketch"])

    return run


def _edges(ids: np.ndarray, linked: np.ndarray) -> pa.RecordBatch | None:
    found = spanning_edges(linked)
    if not found:
        return None
    a, b = ids[np.array(found)].T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _likely_links(floor: float):
    def work(table: pa.Table) -> pa.RecordBatch | None:
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH_SIZE)
        equal = np.zeros((len(sketches), len(sketches)), dtype=np.int16)
        for column in sketches.T:
            equal += column[:, None] == column[None, :]
        return _edges(table.column("doc_id").to_numpy(), pairs_of_cell(table) & (equal >= floor * SKETCH_SIZE))

    return work


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of sorted sets, as a matrix."""
    items = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, counts = np.unique(items, return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    rows, column = rows[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float64)
    step = 4096
    for low in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, (low, low + step))
        part = np.zeros((len(sets), min(step, int(shared.sum()) - low)), dtype=np.float32)
        part[rows[a:b], column[a:b] - low] = 1
        out += part @ part.T
    return out.astype(np.int64)


def _true_links(width: int, min_percent: int):
    def work(table: pa.Table) -> pa.RecordBatch | None:
        texts = table.column("text").combine_chunks()
        sets = [s for words in word_groups(texts, lower=True) for s in shingle_sets(words, width)]
        both = overlaps(sets)
        sizes = np.array([len(s) for s in sets])
        either = sizes[:, None] + sizes[None, :] - both
        return _edges(table.column("doc_id").to_numpy(), pairs_of_cell(table) & (100 * both >= min_percent * either))

    return work


def _likely_groups(classes: DataFrame, floor: float) -> DataFrame:
    """Groups (id, component) of classes that likely links connect."""
    members = classes.select("doc_id", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 40) - 1))).alias("sum"),
        F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("xor"),
    ).where("n > 1")
    # Near copies share many bands: one bucket stands for all with the same members.
    buckets = buckets.groupBy("n", "sum", "xor").agg(F.min("band").alias("band")).select("band", "n")
    met = members.join(buckets, "band").join(classes.select("doc_id", "sketch"), "doc_id")
    cells = block_cells(met, F.ceil(F.col("n") / SKETCH_BLOCK), "doc_id")
    likely = map_groups(cells.drop("n"), ["band", "cell_i", "cell_j"], _likely_links(floor), "a long, b long")
    return connected_components(likely)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group the documents whose word shingles overlap by ``min_percent`` of their union or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Letters A-Z count as
    a-z; words are separated by ASCII white space. Returns a row per input row: doc_id, n_shingles
    (distinct shingles), component_id (smallest doc_id reachable over links) and kept (true for
    the document with that id).

    Null and empty texts and texts of white space have no shingles and are linked with nothing; a
    text shorter than a shingle is one shingle. Rows with a null doc_id keep a null component and
    are kept. Repeated doc_ids share their component. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(docs.mapInArrow(_sketch_batches(shingle_words), _SKETCH_SCHEMA), "sketches")
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = rekeyed(filled.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first_id")), "key_a")
    member = stored(rekeyed(filled.select("doc_id", "key_a", "key_b"), "key_a").join(
        first, ["key_a", "key_b"]).select("doc_id", "first_id").distinct(), "copies")
    classes = stored(filled.join(member.where("doc_id = first_id").select("doc_id"), "doc_id").dropDuplicates(
        ["doc_id"]), "classes")

    groups = _likely_groups(classes, min_percent / 100 - SLACK)
    sized = groups.join(classes.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
    sizes = rekeyed(sized.groupBy("component").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("total")), "component")
    dealt = block_cells(rekeyed(sized, "component").join(sizes, "component"), F.greatest(
        F.ceil(F.col("n") / SET_BLOCK), F.ceil(F.col("total") / SET_BLOCK_SHINGLES)), "id").select(
        F.col("id").alias("doc_id"), "component", "block", "cell_i", "cell_j")
    links = map_groups(dealt.join(docs, "doc_id"), ["component", "cell_i", "cell_j"],
                       _true_links(shingle_words, min_percent), "a long, b long")
    components = connected_components(links)

    labelled = member.join(components.withColumnRenamed("id", "first_id"), "first_id", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "first_id")).alias("component_id"))
    return sketches.select("doc_id", "n_shingles").join(labelled, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"))
