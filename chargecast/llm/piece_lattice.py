"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary, and back.

The pieces that fit a text form a lattice. A forward Viterbi pass gives the best score from the
start to every place; a backward A-star search from the end uses these scores as its heuristic.
They are exact, so complete segmentations come out in order of their scores.

No piece continues over a space or over a character that no piece joins to others, so texts fall
into units with lattices of their own. The best segmentations of units are kept for their next use,
and those of a text are combined from the few units with the closest runners-up.

Files for unigram models hold log probabilities. Files for merge models hold ranks; a piece of rank
r then scores as if its frequency were in proportion to 1 / (r + 1), by Zipf's law.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

N_BEST = 4
# Units whose segmentations a task keeps; beyond that it starts anew.
KEPT_UNITS = 500_000
ROWS_AT_ONCE = 500

_SPACE = "▁"
_BYTE_PENALTY = 10.0
_TIE = 1e-9  # differences up to this come from rounding

SCHEMA = ("doc_id long, ids array<int>, score double, "
          "alternatives array<struct<score: double, place: array<int>, length: array<int>, ids: array<array<int>>>>")
_ALTERNATIVES = pa.list_(pa.struct([("score", pa.float64()), ("place", pa.list_(pa.int32())), (
    "length", pa.list_(pa.int32())), ("ids", pa.list_(pa.list_(pa.int32())))]))


class PieceLattice:
    """Segments texts with the pieces of a model file."""

    def __init__(self, model: bytes, n_best: int = N_BEST) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.n_best = n_best
        self.pieces: dict[str, tuple[int, float]] = {}
        self.bytes: dict[int, int] = {}
        self.texts: list[bytes] = []
        size = library.get_piece_size()
        scores = [library.get_score(i) for i in range(size)]
        ranked = all(s == int(s) for s in scores)
        for i in range(size):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(i) or library.is_unknown(i) or library.is_unused(i):
                self.texts.append(b"")
            else:
                self.pieces[piece.replace(_SPACE, " ")] = (i, -log(1 - scores[i]) if ranked else scores[i])
                self.texts.append(piece.replace(_SPACE, " ").encode())
        if len(self.bytes) != 256:
            raise ValueError("the model has no pieces for single bytes, so some texts can't be encoded")
        # Every beginning of a piece, with the piece if it is one itself.
        self.beginnings: dict[str, tuple[int, float] | None] = {p[:n]: None for p in self.pieces for n in range(1, len(p))}
        self.beginnings.update(self.pieces)
        self.byte_score = min(s for _, s in self.pieces.values()) - _BYTE_PENALTY
        self.over_space = any(" " in p.lstrip(" ") for p in self.pieces)
        # Line breaks stand alone if no piece joins them to other characters.
        breaks = "" if any("\n" in p and len(p) > 1 for p in self.pieces) else "\n"
        self.units = re.compile(f"[{breaks}]| *[^ {breaks}]+| +" if breaks else " *[^ ]+| +")

    def _forward(self, unit: str) -> tuple[list[float], list[list[tuple[float, int, tuple[int, ...], float]]]]:
        """Best score up to every place, and the edges into it: (score over them, start, ids, own score)."""
        n, known = len(unit), self.beginnings
        into: list[list[tuple[float, int, tuple[int, ...], float]]] = [[] for _ in range(n + 1)]
        best = [0.0] * (n + 1)
        for start in range(n):
            if start:
                best[start] = max(into[start])[0]
            base, single = best[start], False
            for end in range(start + 1, n + 1):
                found = known.get(unit[start:end], False)
                if found:
                    into[end].append((base + found[1], start, (found[0],), found[1]))
                    single = single or end == start + 1
                elif found is False:
                    break
            if not single:
                raw = unit[start].encode()
                score = self.byte_score * len(raw)
                into[start + 1].append((base + score, start, tuple([self.bytes[b] for b in raw]), score))
        best[n] = max(into[n])[0]
        return best, into

    def best(self, unit: str) -> tuple[float, tuple[int, ...], float]:
        """Score and ids of the best segmentation, and by how much the second best scores less.

        The second best leaves the best path at one place, looking back from the end, and is the best
        one before it. So the smallest loss of an edge into the best path is the answer.
        """
        n, get = len(unit), self.beginnings.get
        # The two best scores into every place, and where the best edge starts; of ties the shortest edge counts.
        best, second = [0.0] + [-np.inf] * n, [-np.inf] * (n + 1)
        starts, ids = [0] * (n + 1), [()] * (n + 1)
        for start in range(n):
            base, single = best[start], False
            for end in range(start + 1, n + 1):
                found = get(unit[start:end], False)
                if found:
                    score = base + found[1]
                    if score >= best[end]:
                        second[end], best[end], starts[end], ids[end] = best[end], score, start, found
                    elif score > second[end]:
                        second[end] = score
                    single = single or end == start + 1
                elif found is False:
                    break
            if not single:
                raw = unit[start].encode()
                score, end = base + self.byte_score * len(raw), start + 1
                if score >= best[end]:
                    second[end], best[end], starts[end] = best[end], score, start
                    ids[end] = [self.bytes[b] for b in raw]
                elif score > second[end]:
                    second[end] = score
        place, gap, path = n, np.inf, []
        while place:
            gap = min(gap, best[place] - second[place])
            path.append(ids[place][:1] if type(ids[place]) is tuple else ids[place])
            place = starts[place]
        return best[n], tuple([i for part in reversed(path) for i in part]), gap

    def segment(self, unit: str) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n_best`` best segmentations of a unit, as (score, ids), best first."""
        best, into = self._forward(unit)
        out: list[tuple[float, tuple[int, ...]]] = []
        order = count()
        # By how much the path from the end falls short of the best one, place, order, path. Of equally
        # good paths the one that is furthest goes on, so long runs of ties cost no more than others.
        queue: list[tuple] = [(0.0, len(unit), next(order), None)]
        while queue and len(out) < self.n_best:
            loss, place, _, path = heappop(queue)
            if place == 0:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                out.append((best[-1] - loss, tuple(ids)))
                continue
            for reached, start, ids, _ in into[place]:
                less = best[place] - reached
                heappush(queue, (loss + less if less > _TIE else loss, start, next(order), (ids, path)))
        return out

    def split(self, text: str) -> list[str]:
        """Units of a text, with the space that the format puts in front."""
        if not text:
            return []
        return [" " + text] if self.over_space else self.units.findall(" " + text)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that lists of ids stand for; the bytes of all pieces are gathered at once."""
        ids = pc.if_else(ids.is_valid(), ids, pa.scalar([], ids.type))
        gathered = pa.array(self.texts, pa.large_binary()).take(ids.flatten())
        ends = np.frombuffer(gathered.buffers()[1], np.int64, len(gathered) + 1, gathered.offset * 8)
        lists = ids.offsets.to_numpy()
        bounds = ends[lists - lists[0]]
        # The space that the format puts in front of a text becomes a value of its own, and is left out.
        halves = np.append(np.stack([bounds[:-1], np.minimum(bounds[:-1] + 1, bounds[1:])], axis=1).ravel(), bounds[-1])
        texts = pa.Array.from_buffers(pa.large_binary(), 2 * len(ids), [None, pa.py_buffer(halves), gathered.buffers()[2]])
        return texts.take(pa.array(np.arange(1, 2 * len(ids), 2))).cast(pa.string())


class _Encoder:
    """Segments many texts, keeping the results for units."""

    def __init__(self, lattice: PieceLattice) -> None:
        self.lattice = lattice
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.names: list[str] = []
        self.scores: list[float] = []
        self.ids: list[int] = []
        self.starts = [0]
        self.gaps: list[float] = []  # between the best and the second score
        self.found: dict[int, list[tuple[float, tuple[int, ...]]]] = {}  # the best segmentations of units that had to be searched

    def _new(self, unit: str) -> int:
        score, ids, gap = self.lattice.best(unit)
        self.names.append(unit)
        self.scores.append(score)
        self.ids.extend(ids)
        self.starts.append(len(self.ids))
        self.gaps.append(gap)
        self.numbers[unit] = len(self.names) - 1
        return len(self.names) - 1

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[float], list[list[dict]]]:
        """All ids, the offsets of each text in them, the best scores and the alternatives."""
        if len(self.names) > KEPT_UNITS:
            self.clear()
        numbers, get = [], self.numbers.get
        for text in texts:
            numbers.append(np.array([n if (n := get(u)) is not None else self._new(u)
                                     for u in self.lattice.split(text)], dtype=np.int64))
        starts, ids, gaps = np.array(self.starts), np.array(self.ids, np.int32), np.array(self.gaps)
        best = np.array(self.scores)
        units = np.concatenate(numbers)
        lengths = starts[units + 1] - starts[units]
        ends = np.cumsum(lengths)
        gathered = ids[np.repeat(starts[units] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        offsets = np.concatenate([[0], ends])[np.cumsum([0, *map(len, numbers)])]
        scores, others, low = [], [], 0
        for row, own in enumerate(numbers):
            scores.append(float(best[own].sum()))
            places = ends[low:low + len(own)] - lengths[low:low + len(own)] - offsets[row]
            others.append(self._alternatives(own, gaps[own], places, scores[-1]))
            low += len(own)
        return gathered, offsets, scores, others

    def _segmentations(self, number: int) -> list[tuple[float, tuple[int, ...]]]:
        """The best segmentations of a unit; of equally good ones, the one in use comes first."""
        if (known := self.found.get(number)) is not None:
            return known
        used = tuple(self.ids[self.starts[number]:self.starts[number + 1]])
        others = [found for found in self.lattice.segment(self.names[number]) if found[1] != used]
        self.found[number] = [(self.scores[number], used), *others][:self.lattice.n_best]
        return self.found[number]

    def _alternatives(self, units: np.ndarray, gaps: np.ndarray, places: np.ndarray, best: float) -> list[dict]:
        """The text's next segmentations: where they replace how many of the best one's ids by which."""
        wanted = self.lattice.n_best - 1
        closest = np.argpartition(gaps, wanted)[:wanted] if len(gaps) > wanted else np.arange(len(gaps))
        combined: list[tuple[float, tuple]] = [(0.0, ())]
        found_at = {at: self._segmentations(int(units[at])) for at in sorted(closest.tolist())}
        for at, found in found_at.items():
            combined = sorted((loss + found[0][0] - score, (*changes, (at, k)) if k else changes)
                              for loss, changes in combined for k, (score, _) in enumerate(found))[:wanted + 1]
        return [{"score": best - loss, "place": [int(places[at]) for at, _ in changes],
                 "length": [len(found_at[at][0][1]) for at, _ in changes],
                 "ids": [list(found_at[at][k][1]) for at, k in changes]} for loss, changes in combined[1:]]


def encode_pieces(docs: DataFrame, model_path: str, n_best: int = N_BEST, verify: bool = False) -> DataFrame:
    """Segment every whole text into the pieces of the model at ``model_path``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns a row per input
    row: doc_id, ids (the best segmentation), score, and alternatives, the next ``n_best`` - 1 ones
    in order (fewer if there are no more). An alternative has its score and its changes: at ``place``
    in ids, ``length`` ids are replaced by those in ``ids``. Ties come in a fixed order.
    ``verify`` adds ``restored``: whether decoding the ids gives the text, or an empty one for null.

    Null and empty texts have no ids, a score of 0 and no alternatives. Characters without a piece
    are encoded by their bytes, so every text can be restored by ``decode_pieces``. The model file
    is read once where the query is built and sent to the executors.
    """
    model = _shared(docs, model_path)
    names = ["doc_id", "ids", "score", "alternatives"] + ["restored"] * verify

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(PieceLattice(model.value, n_best))
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(low, ROWS_AT_ONCE)
                ids, offsets, scores, others = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                columns = [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                           pa.array(scores, pa.float64()), pa.array(others, _ALTERNATIVES)]
                if verify:
                    texts = pc.fill_null(part.column("text"), "")
                    columns.append(pc.equal(encoder.lattice.decode(columns[1]), texts.cast(pa.string())))
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias(
        "text")).mapInArrow(run, SCHEMA + ", restored boolean" * verify)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text that the column ``ids`` stands for; null ids give an empty text."""
    model = _shared(encoded, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(model.value)
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(low, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*part.columns, lattice.decode(part.column("ids"))],
                                                 [*part.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))


def _shared(df: DataFrame, path: str):
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())
