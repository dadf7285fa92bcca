"""Moved middles and hard negatives against brute force, on small and odd rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chargecast.llm.hard_negatives import LEAF_ROWS, PackedTree, mine_hard_negatives
from chargecast.llm.middle_spans import move_middles, restored_text, unit_lists
from chargecast.llm.words import text_buffers

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)


def _expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[at:at + 8], 16) for at in (0, 8, 16, 24)]
    a, b = sorted(v % (len(units) + 1) for v in h[:2])
    start, middle, end = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(start), len(middle), f"<S>{end}<P>{start}<M>{middle}"
    return len(units), "psm", len(start), len(middle), f"<P>{start}<S>{end}<M>{middle}"


def test_middles_match_brute_force_and_can_be_put_back(spark):
    rng = random.Random(3)
    texts = [None, "", "a", "é", "<P", "holds <M> itself", "x" * 70_000, "1 2  3\r\n", "S>P>", "<" * 40]
    texts += ["".join(rng.choice(["word", " ", "é", "<", "S>", "梦", "\n", "Ab", "7"]) for _ in range(rng.randrange(1, 900)))
              for _ in range(150)]
    rows = [(i, t, "x", 5) for i, t in enumerate(texts)] + [(None, "no id here", "x", 5), (12, texts[12], "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)
    got = move_middles(docs).withColumn("restored", restored_text(F.col("output"), F.col("form")))
    found = sorted((tuple(r) for r in got.collect()), key=str)
    want = sorted(((i, *_expected(i, t), t or "") for i, t, *_ in rows), key=str)
    assert found == want
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    assert move_middles(docs.limit(0)).count() == 0


def test_every_rank_is_found_in_lists_of_several_lanes():
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab é.") for _ in range(n)) for n in (0, 5000, 1, 300, 0)]
    lists = unit_lists(*text_buffers(pa.array(texts)))
    assert len(lists.lanes) == 4
    units = [UNIT.findall(t) for t in texts]
    for share in np.linspace(0, 1, 60):
        ranks = np.array([round(share * len(u)) for u in units])
        assert lists.offsets(ranks).tolist() == [len("".join(u[:r])) for u, r in zip(units, ranks)]


def _negatives(rows: list[tuple], is_anchor, positives=5, negatives=10) -> set[tuple]:
    rows = [(i, label, np.floor(np.array(v, float) * 256)) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, label, vector in rows:
        if not is_anchor(i):
            continue
        scored = sorted((-int(vector @ v), j, other) for j, other, v in rows if j != i)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score][:negatives]
            out |= {(i, positive, rank + 1, j, -score, -s) for rank, (s, j, _) in enumerate(fits)}
    return out


def test_negatives_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12)) + 1
    rows = [(i, (centres[i % 6] * 0.3 + rng.normal(size=12) * 0.2).tolist(), int(rng.integers(4))) for i in range(900)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(400)]  # ties, in one large group of copies
    odd = [None, [], [0.0] * 12, [math.nan] * 12, [None] + [1.0] * 11, [math.inf] * 12]
    rows += [(2000 + 20 * i, vector, 1) for i, vector in enumerate(odd) if vector != []] + [(2200, rows[1][1], None)]
    frame = spark.createDataFrame([(*r, 3) for r in rows + rows[:50]],
                                  "vec_id long, embedding array<double>, label int, score int")
    found = [tuple(r) for r in mine_hard_negatives(frame, frame["vec_id"] % 20 == 0).collect()]
    want = _negatives(rows, lambda i: i % 20 == 0)
    assert len(found) == len(want) > 1000 and set(found) == want
    assert mine_hard_negatives(frame.limit(0), frame["vec_id"] % 20 == 0).count() == 0
    assert mine_hard_negatives(frame, frame["vec_id"] < 0).count() == 0


def test_vectors_of_unequal_length_and_missing_ids(spark):
    rows = [(0, [1.0], 1), (1, [1.0, 1.0], 1), (2, [0.5, 3.0, 1.0], 2), (3, [], 2), (None, [0.5], 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert [tuple(r) for r in mine_hard_negatives(frame, frame["vec_id"] == 0).collect()] == [
        (0, 1, 1, 2, 256 * 256, 128 * 256)]


@pytest.mark.parametrize("same", [True, False])
def test_search_opens_few_boxes_of_clustered_rows(same):
    rng = np.random.default_rng(4)
    n, groups = 40 * LEAF_ROWS, 5  # so a cluster fills several leaves
    of = rng.integers(groups, size=n)
    vectors = np.floor(256 * (np.eye(groups)[of] + rng.normal(size=(n, groups)) * 0.01))
    labels = rng.integers(3, size=n)
    tree = PackedTree(np.arange(n), labels, vectors)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            read.extend([at] if isinstance(at, slice) and at.start is not None else [])
            return super().__getitem__(at)

    tree.vectors = tree.vectors.view(Counted)
    [(ids, scores)] = tree.search(7, labels[7], vectors[7], same, np.array([-np.inf]), np.array([np.inf]), 5)
    order = np.lexsort((np.arange(n), -(vectors @ vectors[7])))
    fits = (labels[order] == labels[7]) == same
    assert ids.tolist() == [i for i in order[fits].tolist() if i != 7][:5]
    assert 0 < len(read) < 20  # of more than 40 leaves
