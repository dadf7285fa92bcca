"""Fill-in-the-middle: move the middle of a text behind its end, so that models learn to fill gaps.

A text is cut at two random places between units, a word or a single other character, which must
be found by their rank. The units of each text form an indexable skip list: its bottom lane holds
every unit, each lane above one node for FANOUT nodes below. A node carries how many units and how
many code points it spans. Going down the lanes and adding up widths reaches a unit's rank exactly,
in a few steps, and gives its place in the text. The lists of many texts lie side by side in arrays,
so all of them are searched at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import GROUP_BYTES, text_buffers

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FANOUT = 16

# Shares of documents, in percent: those left as they are, and of the others those with the suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class SkipLists:
    """Indexable skip lists over the units of consecutive texts.

    ``chars`` holds the code points of every unit; text t has the units bounds[t] .. bounds[t + 1] - 1.
    """

    def __init__(self, bounds: np.ndarray, chars: np.ndarray) -> None:
        # Lanes from the bottom up: first node of every text, and the widths of the nodes.
        self.lanes = [(bounds, np.ones(len(chars), dtype=np.int64), chars)]
        while len(sizes := np.diff(bounds)) and sizes.max() > FANOUT:
            above = np.concatenate([[0], np.cumsum(-(-sizes // FANOUT))])
            within = np.arange(above[-1]) - np.repeat(above[:-1], np.diff(above))
            starts = np.repeat(bounds[:-1], np.diff(above)) + within * FANOUT
            _, units, chars = self.lanes[-1]
            self.lanes.append((above, np.add.reduceat(units, starts), np.add.reduceat(chars, starts)))
            bounds = above

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Code points before the unit of the given rank, for one rank in every text."""
        left = ranks.astype(np.int64)
        passed = np.zeros(len(ranks), dtype=np.int64)
        step = np.zeros(len(ranks), dtype=np.int64)  # place in the lane, counted from the text's first node
        for bounds, units, chars in reversed(self.lanes):
            step *= FANOUT
            moving = np.flatnonzero(left > 0)
            while len(moving):
                node = bounds[moving] + step[moving]
                fits = units[node] <= left[moving]
                moving, node = moving[fits], node[fits]
                left[moving] -= units[node]
                passed[moving] += chars[node]
                step[moving] += 1
                moving = moving[left[moving] > 0]
        return passed


def unit_lists(data: np.ndarray, offsets: np.ndarray) -> SkipLists:
    """Skip lists over the units of UTF-8 texts: runs of A-Z and a-z, and all other single characters."""
    low, high = int(offsets[0]), int(offsets[-1])
    part = data[low:high]
    character = (part & 0xC0) != 0x80
    letter = ((part | 32) >= 97) & ((part | 32) <= 122)
    first = character.copy()
    first[1:] &= ~(letter[1:] & letter[:-1])
    inner = offsets[:-1][np.diff(offsets) > 0] - low
    first[inner] = True
    starts = np.flatnonzero(first)
    chars = np.add.reduceat(character, starts, dtype=np.int64) if len(starts) else np.zeros(0, dtype=np.int64)
    return SkipLists(np.searchsorted(starts, offsets - low), chars)


def _groups(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Rows of about GROUP_BYTES; a longer text is a group of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def _draw(doc_id: Column, seed: int, number: int) -> Column:
    """One of eight random 32-bit numbers of a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def _arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffers(batch.column("text"))
        for first, last in _groups(offsets):
            rows = batch.slice(first, last - first)
            lists = unit_lists(data, offsets[first:last + 1])
            n = np.diff(lists.lanes[0][0])
            cuts = [rows.column(c).to_numpy() % (n + 1) for c in ("cut_1", "cut_2")]
            starts, ends = lists.offsets(np.minimum(*cuts)), lists.offsets(np.maximum(*cuts))
            forms, outputs = [], []
            for text, form, a, b in zip(rows.column("text").to_pylist(), rows.column("form").to_pylist(),
                                        starts.tolist(), ends.tolist()):
                if not text or PREFIX in text or SUFFIX in text or MIDDLE in text:
                    form = "plain"
                forms.append(form)
                if form == "plain":
                    outputs.append(text or "")
                elif form == "psm":
                    outputs.append(f"{PREFIX}{text[:a]}{SUFFIX}{text[b:]}{MIDDLE}{text[a:b]}")
                else:
                    outputs.append(f"{SUFFIX}{text[b:]}{PREFIX}{text[:a]}{MIDDLE}{text[a:b]}")
            plain = np.array(forms) == "plain"
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n, pa.int64()), pa.array(forms, pa.string()),
                 pa.array(starts, pa.int64(), mask=plain), pa.array(ends - starts, pa.int64(), mask=plain),
                 pa.array(outputs, pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def move_middles(docs: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT,
                 suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Rearrange every whole text so that its middle comes last.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns a row per input
    row: doc_id, n (units of the text), form, prefix_chars and middle_chars (code points) and output:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle;
    * ``plain``: the text itself, without cuts.

    Cuts and forms depend on ``seed`` and doc_id alone, so rows with the same doc_id are treated alike;
    a null doc_id is one more id. Null texts count as empty ones. Those, and texts that already hold a
    marker, stay plain.
    """
    doc_id = F.col("doc_id").cast("long")
    form = F.when(_draw(doc_id, seed, 3) % 100 >= 100 - plain_percent, "plain").when(
        _draw(doc_id, seed, 4) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = docs.select(doc_id.alias("doc_id"), F.col("text").cast("string").alias("text"), form.alias("form"),
                       _draw(doc_id, seed, 1).alias("cut_1"), _draw(doc_id, seed, 2).alias("cut_2"))
    return rows.mapInArrow(_arrange, SCHEMA)


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``move_middles`` rearranged; no marker can arise where parts and markers meet."""
    parts = F.split(output, "<[PSM]>")
    return F.when(form == "plain", output).when(
        form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2)))).otherwise(
        F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
