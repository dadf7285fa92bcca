"""Benchmark items inside documents, small edits included.

Windows of a document as long as an item are embedded by the random walk of Chakraborty,
Goldenberg and Koucky (2016): a pointer moves over the words, and at each step random bits of the
word under it decide whether it moves on. Two texts within a small edit distance come to the same
words at most steps, so edit distance becomes Hamming distance. Some steps are sampled as a hash
key; a window and an item with equal keys are a candidate, and repeated embeddings with keys of
their own raise the recall. Exact edit distances decide.

The walks over two texts drift apart with every edit, so long items are cut into pieces. At least one piece
of a passage has no more than its share of the edits, and is found like a short item; the passage around it
is then compared with the whole item.

An edit changes three runs of three words at most, so a window can only match if most of its runs of
three words occur in some item. Other windows are left out beforehand, which loses nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import WordGroup, mix, window_hashes, word_groups

# A passage may differ from an item by one word in so many.
WORDS_PER_EDIT = 10
# Shorter items are common phrases rather than test questions.
MIN_WORDS = 8
# With 4 sampled steps and 32 embeddings, more than 99 of 100 passages of so many words are found at the edit limit.
PIECE_WORDS = 60
SAMPLED_STEPS = 4
EMBEDDINGS = 32
# Items are sent to the tasks in blocks of about so many words; each block is one pass over the documents.
BLOCK_WORDS = 1_000_000

_RUN = 3
_TABLE_BITS = 22
_WINDOWS_AT_ONCE = 1 << 12


def _edit_limit(length: int) -> int:
    return length // WORDS_PER_EDIT


def _least_runs(length: int) -> int:
    """Runs that an item of so many words keeps at its edit limit."""
    return length - _RUN + 1 - _RUN * _edit_limit(length)


def passage_distance(item: np.ndarray, words: np.ndarray, limit: int) -> int:
    """Least edit distance, in words, of ``item`` to a beginning of ``words``; over ``limit``: limit + 1."""
    item, words = item.tolist(), words.tolist()[:len(item) + limit]
    far = limit + 1
    row = [min(j, far) for j in range(len(words) + 1)]
    for i, symbol in enumerate(item, 1):
        low, high = max(1, i - limit), min(len(words), i + limit)
        new = [far] * (len(words) + 1)
        if i <= limit:
            new[0] = i
        for j in range(low, high + 1):
            new[j] = min(row[j - 1] + (symbol != words[j - 1]), row[j] + 1, new[j - 1] + 1, far)
        row = new
        if min(row) >= far:
            return far
    return min(row)


def _last_row(item: np.ndarray, words: np.ndarray, anywhere: bool) -> np.ndarray:
    """Edit distances of ``item`` to what ends at each place of ``words`` and begins at 0, or ``anywhere``."""
    places = np.arange(len(words) + 1)
    row = np.zeros_like(places) if anywhere else places
    for i, symbol in enumerate(item, 1):
        new = np.full_like(places, i)
        new[1:] = np.minimum(row[:-1] + (words != symbol), row[1:] + 1)
        row = np.minimum.accumulate(new - places) + places
    return row


def passage_place(item: np.ndarray, words: np.ndarray, limit: int) -> int | None:
    """Where the part of ``words`` nearest to ``item`` begins; None if its edit distance is over ``limit``."""
    distances = _last_row(item, words, anywhere=True)
    end = int(distances.argmin())
    if distances[end] > limit:
        return None
    return end - int(_last_row(item[::-1], words[:end][::-1], anywhere=False).argmin())


def _pieces(length: int) -> tuple[int, list[int]]:
    """Words of each piece of an item, and where the pieces begin."""
    count = -(-length // PIECE_WORDS)
    return length // count, [i * (length // count) for i in range(count)]


def embedding_keys(windows: np.ndarray) -> np.ndarray:
    """Hash keys of the sampled steps of every embedding: (embeddings, windows) for (windows, words)."""
    n, length = windows.shape
    rng = np.random.default_rng(length)
    # The pointer moves on at every other step on average, and has left the window after about twice its length.
    steps = np.array([rng.choice(2 * length, size=SAMPLED_STEPS, replace=False) for _ in range(EMBEDDINGS)])
    padded = np.concatenate([windows, np.zeros((n, 1), dtype=np.uint64)], axis=1).ravel()
    first = np.arange(n)[None, :] * (length + 1)
    place = np.zeros((EMBEDDINGS, n), dtype=np.int64)
    keys = np.repeat(np.arange(1, EMBEDDINGS + 1, dtype=np.uint64)[:, None], n, axis=1)
    seeds = rng.integers(1 << 63, size=(EMBEDDINGS, 1)).astype(np.uint64)
    multipliers = rng.integers(1 << 63, size=2 * length).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    for step in range(int(steps.max()) + 1):
        under = padded[first + place]
        sampled = np.flatnonzero((steps == step).any(axis=1))
        if len(sampled):
            keys[sampled] = mix(keys[sampled] ^ under[sampled])
        # The top bit of a hash of the word, the embedding and the step.
        place += (((under ^ seeds) * multipliers[step]) >> np.uint64(63)).astype(np.int64)
        np.minimum(place, length, out=place)
    return keys


class ItemIndex:
    """Finds a block of benchmark items in word groups."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.by_length: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        known = np.zeros(1 << _TABLE_BITS, dtype=bool)
        for words in word_groups(pa.array([text for _, text in items], pa.string())):
            for r in range(words.first, words.last):
                own = words.hashes[words.bounds[r - words.first]:words.bounds[r - words.first + 1]]
                if len(own) >= MIN_WORDS:
                    self.by_length[len(own)].append((items[r][0], own))
                    known[window_hashes(own, _RUN) >> np.uint64(64 - _TABLE_BITS)] = True
        self.known = known
        self.keys: dict[int, list[np.ndarray]] = {}  # by length: the keys of each piece of the items
        for length, items in self.by_length.items():
            size, offsets = _pieces(length)
            self.keys[length] = [embedding_keys(np.stack([own[o:o + size] for _, own in items])) for o in offsets]
        self.runs = {length: np.unique(np.concatenate([window_hashes(own, _RUN) for _, own in items]))
                     for length, items in self.by_length.items()}

    def find(self, words: WordGroup) -> dict[int, dict[int, int]]:
        """By row of the group: the items found, with their first words' numbers."""
        found: dict[int, dict[int, int]] = defaultdict(dict)
        if not self.by_length or not len(words.hashes):
            return found
        total = len(words.hashes)
        runs = np.zeros(total + 1, dtype=np.int32)  # known runs that begin before each place
        hashes = window_hashes(words.hashes, _RUN)
        known = self.known[hashes >> np.uint64(64 - _TABLE_BITS)]
        met = np.flatnonzero(known)
        np.cumsum(known, out=runs[1:len(known) + 1])
        runs[len(known) + 1:] = runs[len(known)]
        longest = max(self.by_length)
        places = np.arange(total)
        reach = runs[np.minimum(places + longest + _edit_limit(longest), total)]
        places = places[reach - runs[:-1] >= min(map(_least_runs, self.by_length))]
        row = np.searchsorted(words.bounds, places, side="right") - 1
        row_end = words.bounds[row + 1]
        for length, items in self.by_length.items():
            limit = _edit_limit(length)
            own = met[np.isin(hashes[met], self.runs[length])]
            if len(own) < _least_runs(length):
                continue
            fits = (places + length - limit <= row_end) & (np.searchsorted(own, np.minimum(
                places + length + limit, row_end)) - np.searchsorted(own, places) >= _least_runs(length))
            at, ends, rows = places[fits], row_end[fits], row[fits]
            if length > PIECE_WORDS:
                self._match_pieces(words, length, items, at, ends, found)
                continue
            for low in range(0, len(at), _WINDOWS_AT_ONCE):
                self._match(words, length, items, *(x[low:low + _WINDOWS_AT_ONCE] for x in (at, ends, rows)), found)
        return found

    @staticmethod
    def _keys_at(words: WordGroup, length: int, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
        index = at[:, None] + np.arange(length)
        return embedding_keys(np.where(
            index < ends[:, None], words.hashes[np.minimum(index, len(words.hashes) - 1)], np.uint64(0)))

    def _match_pieces(self, words, length, items, at, ends, found) -> None:
        limit = _edit_limit(length)
        size, offsets = _pieces(length)
        # All places that a passage beginning at one of ``at`` may cover.
        edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, np.minimum(at + length + limit, ends), -1)
        covered = np.flatnonzero(np.cumsum(edges)[:-1])
        tried: dict[tuple[int, int], list[int]] = defaultdict(list)
        for low in range(0, len(covered), _WINDOWS_AT_ONCE):
            places = covered[low:low + _WINDOWS_AT_ONCE]
            rows = np.searchsorted(words.bounds, places, side="right") - 1
            keys = self._keys_at(words, size, places, words.bounds[rows + 1])
            for offset, own in zip(offsets, self.keys[length]):
                for number, (item_id, item) in enumerate(items):
                    for w in np.flatnonzero((keys == own[:, number:number + 1]).any(axis=0)).tolist():
                        row, start = int(rows[w]), int(places[w]) - offset
                        if item_id in found[row] or any(abs(start - t) <= limit for t in tried[row, number]):
                            continue
                        tried[row, number].append(start)
                        # Edits move the passage by up to the limit, and so does the start tried for its neighbours.
                        first = max(int(words.bounds[row]), start - 2 * limit)
                        last = min(int(words.bounds[row + 1]), start + length + 3 * limit)
                        place = passage_place(item, words.hashes[first:last], limit)
                        if place is not None:
                            found[row][item_id] = first + place - int(words.bounds[row])

    def _match(self, words, length, items, at, ends, rows, found) -> None:
        limit = _edit_limit(length)
        keys = self._keys_at(words, length, at, ends)
        for number, (item_id, item) in enumerate(items):
            equal = (keys == self.keys[length][0][:, number:number + 1]).sum(axis=0)
            # The windows with the most equal keys first: they are the closest.
            for w in sorted(np.flatnonzero(equal).tolist(), key=lambda w: -equal[w]):
                if item_id in found[int(rows[w])]:
                    continue
                if passage_distance(item, words.hashes[at[w]:ends[w]][:length + limit], limit) <= limit:
                    found[int(rows[w])][item_id] = int(at[w] - words.bounds[rows[w]])


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Find items of ``benchmark`` that documents contain, up to one edited word in ten.

    ``docs`` needs ``doc_id`` (long) and ``text``; ``benchmark`` has ``item_id`` (long) and ``text``;
    other columns are ignored. Words are compared in lower case, in any script. Returns a row per document:
    doc_id, leaked (whether it contains an item), item_ids (sorted) and places (number of the word
    at which each begins).

    Null and empty texts contain nothing. Items that are null or shorter than eight words are
    ignored; repeated items are found alike. Without items, no document is leaked.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), _lower_text())
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL")
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = max(1, -(-words // block_words))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _lower_text(),
                        F.expr("cast(array() as array<struct<item_id: long, place: int>>)").alias("found"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast([(r["item_id"], r["text"]) for r in part])
        found = found.mapInArrow(_finder(shared), found.schema)
    return found.withColumn("found", F.array_sort("found")).select(
        "doc_id", (F.size("found") > 0).alias("leaked"), F.col("found.item_id").alias("item_ids"),
        F.col("found.place").alias("places"))


def _lower_text() -> Column:
    return F.lower(F.col("text").cast("string")).alias("text")


def _finder(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(shared.value)
        for batch in batches:
            found = batch.column("found").to_pylist()
            for words in word_groups(batch.column("text")):
                for row, items in index.find(words).items():
                    found[words.first + row] += [{"item_id": i, "place": p} for i, p in items.items()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array(found, batch.column("found").type)],
                ["doc_id", "text", "found"])

    return run
