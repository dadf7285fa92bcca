"""Removal of passages that occur more than once in a corpus.

Windows of a fixed number of words are compared by Rabin-Karp hashes that Spark counts. Only
windows that can repeat are counted: within every window the smallest hash of a shorter window is
its anchor, equal windows have equal anchors, and about one anchor stands for a dozen windows. So
the anchors are counted first, and then every window over an anchor that occurs more than once.
Repeated windows of a document merge into maximal intervals, whose words are removed.

Hashes have 64 bits: in a corpus of a trillion windows, about one window in ten million is taken
for a repeated one by chance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .graph import rekeyed
from .words import WordGroup, window_hashes, word_groups

WINDOW_WORDS = 35


def _anchor_width(width: int) -> int:
    """Words of an anchor: a third of a window, so that anchors are rare and rarely repeat by chance."""
    return max(1, width // 3)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` consecutive values, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def _window_anchors(words: WordGroup, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and anchor of every window that lies within one row, and the hashes of all short windows."""
    short = _anchor_width(width)
    rows = words.rows_of_words()
    n = len(rows) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = window_hashes(words.hashes, short)
    starts = np.flatnonzero(rows[:n] == rows[width - 1:])
    return starts, _sliding(hashes, width - short + 1, np.minimum)[starts], hashes


def _batch(ids: pa.Array, rows: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(hashes.view(np.int64))], ["doc_id", "hash"])


def _anchors(width: int):
    """(doc_id, hash) for each place that is the anchor of a window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_groups(batch.column("text")):
                starts, anchors, hashes = _window_anchors(words, width)
                if not len(starts):
                    continue
                # A place is an anchor if it holds the smallest hash of one of the windows over it.
                reach = width - _anchor_width(width) + 1
                least = np.zeros(len(hashes) + reach - 1, dtype=np.uint64)
                least[starts + reach - 1] = anchors
                places = np.flatnonzero(_sliding(least, reach, np.maximum)[:len(hashes)] == hashes)
                yield _batch(batch.column("doc_id"), words.first + words.rows_of_words()[places], hashes[places])

    return run


def _member(values: np.ndarray, wanted: pa.Array, rows: np.ndarray, first: int) -> np.ndarray:
    """Which values are in the list of their own row."""
    offsets = np.frombuffer(wanted.buffers()[1], np.int32)[wanted.offset:wanted.offset + len(wanted) + 1]
    lists = wanted.values.to_numpy().view(np.uint64)
    found = np.zeros(len(values), dtype=bool)
    at = np.searchsorted(rows, np.arange(rows[-1] + 2)) if len(rows) else np.zeros(1, np.int64)
    for r, (a, b) in enumerate(zip(at, at[1:])):
        low, high = offsets[first + r], offsets[first + r + 1]
        if b > a and high > low:
            found[a:b] = np.isin(values[a:b], lists[low:high])
    return found


def _windows(width: int):
    """(doc_id, hash) for each window over one of the row's repeated anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("hashes").is_valid())
            for words in word_groups(batch.column("text")):
                starts, anchors, _ = _window_anchors(words, width)
                if not len(starts):
                    continue
                hashes, rows = words.windows(width)
                keep = _member(anchors, batch.column("hashes"), rows, words.first)
                if keep.any():
                    yield _batch(batch.column("doc_id"), words.first + rows[keep], hashes[keep])

    return run


def _removal(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_groups(batch.column("text")):
                rows = words.last - words.first
                removed = np.zeros(len(words.hashes), dtype=bool)
                if batch.column("hashes").null_count < len(batch):
                    hashes, of = words.windows(width)
                    repeated = _member(hashes, batch.column("hashes"), of, words.first)
                    starts = words.bounds[of] + np.arange(len(of)) - np.searchsorted(of, of)
                    edges = np.zeros(len(removed) + 1, dtype=np.int64)
                    np.add.at(edges, starts[repeated], 1)
                    np.add.at(edges, starts[repeated] + width, -1)
                    removed = np.cumsum(edges)[:-1] > 0
                counts = np.add.reduceat(np.append(removed, False), words.bounds[:-1], dtype=np.int64)
                counts[np.diff(words.bounds) == 0] = 0
                kept = []
                for r, text in enumerate(batch.column("text").slice(words.first, rows).to_pylist()):
                    parts = (text or "").encode().split()
                    if counts[r]:
                        parts = compress(parts, ~removed[words.bounds[r]:words.bounds[r + 1]])
                    kept.append(b" ".join(parts))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(words.first, rows), pa.array(np.diff(words.bounds), pa.int64()),
                    pa.array(counts), pa.array(kept, pa.binary()).cast(pa.string()),
                    batch.column("carried").slice(words.first, rows)],
                    ["doc_id", "n_words", "n_removed", "kept_text", "carried"])

    return run


def _repeated(hashes: DataFrame) -> DataFrame:
    """For every document, the list of its hashes that occur more than once in all documents."""
    often = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    return rekeyed(rekeyed(hashes, "hash").join(rekeyed(often, "hash"), "hash"), "hash").groupBy("doc_id").agg(
        F.collect_list("hash").alias("hashes"))


def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS,
                             carry: Sequence[str] = ()) -> DataFrame:
    """Remove every word that lies in a window of ``window_words`` words that occurs elsewhere too.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored but for those named in
    ``carry``. All occurrences go, the first included, and so do those that repeat within one
    document. Windows are judged on the input as it is. Returns a row per input row: doc_id, n_words,
    n_removed, kept_text (the kept words joined by single spaces) and carried, a struct of the
    columns to carry (null without any).

    Null, empty and blank texts have no words and an empty kept_text. Texts shorter than a window
    stay whole. Rows with a null doc_id count as places where a window occurs, but keep all words.
    Repeated rows are repeated passages. An empty table gives an empty result.
    """
    carried = F.struct(*[F.col(f"`{name}`") for name in carry]) if carry else F.lit(None).cast("string")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       carried.alias("carried"))
    schema = "doc_id long, hash long"
    # Both joins shuffle the texts in the same way, so Spark does it once.
    anchors = _repeated(docs.select("doc_id", "text").mapInArrow(_anchors(window_words), schema))
    windows = _repeated(docs.join(anchors, "doc_id", "left").mapInArrow(_windows(window_words), schema))
    result = StructType().add("doc_id", "long").add("n_words", "long").add("n_removed", "long").add(
        "kept_text", "string").add(docs.schema["carried"])
    return docs.join(windows, "doc_id", "left").mapInArrow(_removal(window_words), result)
