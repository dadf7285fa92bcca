"""Token counts of whole texts with a SentencePiece model.

Long texts are encoded in overlapping chunks. Two neighbouring encodings are spliced where both
have a token boundary that is proven to be stable: a space after another character, for a model in
which no piece continues over a space. No merge can cross such a place, whatever stands around it.
Where an overlap holds no such boundary it is widened, in the end to the whole chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_LIMIT = 4096
CHUNK_BYTES = 32_768
OVERLAP_BYTES = 256

_SPACE = "▁"  # stands for a space in pieces


class ChunkedEncoder:
    """Counts the tokens that the library gives for whole texts."""

    def __init__(self, model: bytes, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        n = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(n)]
        sizes = [1 if self.library.is_byte(i) else len(p.replace(_SPACE, " ").encode()) for i, p in enumerate(pieces)]
        self.piece_bytes = np.array(sizes)
        over_space = any(_SPACE in p.lstrip(_SPACE) for p in pieces)
        # The sizes of pieces give byte offsets only if the model leaves texts as they are.
        probe = "  ﬁ Á  x "
        kept = self.library.decode(self.library.encode(probe)) == probe
        self.can_splice = kept and not over_space

    def _ends(self, data: bytes, low: int, high: int) -> np.ndarray:
        """Byte offsets in ``data`` at which the tokens of ``data[low:high]`` end."""
        ids = self.library.encode(data[low:high].decode())
        return low - 1 + np.cumsum(self.piece_bytes[ids])  # less the space that the library puts in front

    @staticmethod
    def _character(data: bytes, at: int) -> int:
        while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
            at -= 1
        return at

    def count_long(self, text: str) -> int:
        data = text.replace(_SPACE, " ").encode()  # the library takes both for a space
        total, low, start = 0, 0, -1  # tokens that end up to start are counted; the current chunk begins at low
        high = self._character(data, self.chunk)
        ends = self._ends(data, low, high)
        while high < len(data):
            overlap = self.overlap
            after = self._character(data, high + self.chunk)
            while True:
                again = max(self._character(data, high - overlap), low)
                following = self._ends(data, again, after)
                common = np.intersect1d(ends, following)
                stable = [p for p in common.tolist() if max(again, start) < p < high
                          and data[p] == 32 and data[p - 1] != 32]
                if stable or again == low:
                    break
                overlap *= 2
            if stable:
                total += int(np.count_nonzero((ends > start) & (ends <= stable[0])))
                start, low = stable[0], again
            ends, high = following, after  # without a stable boundary this encoding spans both chunks
        return total + int(np.count_nonzero(ends > start))

    def counts(self, texts: list[str]) -> list[int]:
        short = [t if len(t) <= self.chunk // 4 or not self.can_splice else "" for t in texts]
        out = [len(ids) for ids in self.library.encode(short, num_threads=1)]
        for r, text in enumerate(texts):
            if text and not short[r]:
                out[r] = self.count_long(text) if self.can_splice else len(self.library.encode(text))
        return out


def count_tokens(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count the tokens of every whole text with the SentencePiece model at ``model_path``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Special tokens are not
    added, and nothing is cut off. Returns a row per input row: doc_id, n_bytes (UTF-8), n_tokens and
    over_limit (more than ``limit`` tokens). A null text counts as an empty one, with no tokens.

    The model file is read once where the query is built and sent to the executors.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkedEncoder(model.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                counts = encoder.counts([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_bytes"), pa.array(counts, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(
        F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)
