"""Operators on documents against brute force, on small and odd rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece

from chargecast.llm.benchmark_leaks import ItemIndex, find_benchmark_leaks
from chargecast.llm.near_duplicates import near_duplicates
from chargecast.llm.piece_lattice import PieceLattice, decode_pieces, encode_pieces
from chargecast.llm.queries import nbest_pieces
from chargecast.llm.repeated_passages import remove_repeated_passages
from chargecast.llm.token_counts import ChunkedEncoder, count_tokens
from chargecast.llm.toxicity import score_toxicity
from chargecast.llm.words import word_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# The last three columns have names that operators use inside.
SCHEMA = "doc_id long, text string, hash string, found int, component string"


def _passage(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def _texts() -> list[str | None]:
    rng = random.Random(4)
    shared = _passage(rng, 50)
    base = _passage(rng, 120)
    texts = [None, "", " \n\t ", "one", "one", "two words", "x" * 70_000, "Éa ß\x0b\x0cñ"]
    texts += [" ".join(_passage(rng, 20) + shared + _passage(rng, 20)) for _ in range(3)]
    texts += [" ".join(shared + _passage(rng, 5) + shared)]
    for edits in (0, 0, 1, 1, 2, 2, 3, 4, 6):
        words = list(base)
        for _ in range(edits):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
        texts.append("\n".join(words))
    texts.append(texts[-1].upper())
    texts.append(" ".join(_passage(rng, 30_000)))
    texts.append(" ".join(["again"] * 90))
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_brute_force(docs, texts, no_docs):
    width = 35
    words = [WORD.findall(t or "") for t in texts]
    counts = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs, width, carry=["found", "hash"]).collect()}
    assert len(got) == len(texts)
    for i, own in enumerate(words):
        gone = [False] * len(own)
        for at in range(len(own) - width + 1):
            if counts[tuple(own[at:at + width])] > 1:
                gone[at:at + width] = [True] * width
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(own), sum(gone))
        assert got[i]["kept_text"] == " ".join(w for w, g in zip(own, gone) if not g)
        assert got[i]["carried"].asDict() == {"found": 1, "hash": "x"}
    assert remove_repeated_passages(no_docs).count() == 0


def test_near_duplicates_match_brute_force(docs, texts, no_docs):
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(sets)))
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if x and 100 * len(x & y) >= 85 * len(x | y)]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert [got[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert [got[i]["component_id"] for i in range(len(sets))] == component
    assert all(got[i]["kept"] == (component[i] == i) for i in got)
    assert len(set(component)) < len(sets) - 3
    assert near_duplicates(no_docs).count() == 0


def test_rows_without_an_id_stay(spark):
    rows = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    got = near_duplicates(rows).collect()
    assert len(got) == 4 and all(r["kept"] for r in got)
    assert remove_repeated_passages(rows, 2).count() == 4


def test_benchmark_items_are_found_within_the_edit_limit(spark, docs, no_docs):
    rng = random.Random(9)
    items = [[f"é{word}" for word in _passage(rng, n)] for n in (15, 24, 40, 59, 8)]
    rows, expected = [], {}
    for i in range(200):
        number = i % len(items)
        words = list(items[number])
        edits = len(words) // 10 if i < 150 else len(words) // 2
        for at in rng.sample(range(len(words)), edits):
            words[at] = f"edit{rng.randrange(10 ** 6)}"
        rows.append((i, " ".join(_passage(rng, rng.randrange(60)) + words + _passage(rng, rng.randrange(60))).upper()))
        expected[i] = [number] if i < 150 else []
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in enumerate(items)] + [(7, None), (8, "too short")],
                                      "item_id long, text string")
    got = {r["doc_id"]: r["item_ids"] for r in find_benchmark_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"), benchmark, block_words=60).collect()}
    assert sum(got[i] == expected[i] for i in range(150)) >= 148
    assert all(got[i] == [] for i in range(150, 200) if len(items[i % 5]) >= 10)
    assert not find_benchmark_leaks(docs, benchmark).where("leaked").count()
    assert find_benchmark_leaks(docs, benchmark.limit(0)).count() == docs.count()
    assert find_benchmark_leaks(no_docs, benchmark).count() == 0


def test_token_counts_equal_the_library(docs, texts, no_docs):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = {r["doc_id"]: r for r in count_tokens(docs, MODEL).collect()}
    for i, text in enumerate(texts):
        assert got[i]["n_tokens"] == len(library.encode(text or ""))
        assert got[i]["n_bytes"] == len((text or "").encode())
    assert count_tokens(no_docs, MODEL).count() == 0


def test_spliced_chunks_equal_whole_texts():
    rng = random.Random(2)
    with open(MODEL, "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for chunk, overlap in ((40, 4), (64, 8), (300, 16)):
        encoder = ChunkedEncoder(model, chunk, overlap)
        assert encoder.can_splice
        for _ in range(150):
            text = "".join(rng.choice(["the", " ", " ", "  ", "é", "\n", "ing", ".", "▁", "<s>", "梦"])
                           for _ in range(rng.randrange(1, 400)))
            assert encoder.count_long(text) == len(library.encode(text)), repr(text)


def _all_segmentations(lattice: PieceLattice, unit: str) -> list[float]:
    scores = []

    def extend(at: int, score: float) -> None:
        if at == len(unit):
            scores.append(score)
            return
        for end in range(at + 1, len(unit) + 1):
            if piece := lattice.pieces.get(unit[at:end]):
                extend(end, score + piece[1])
        if unit[at] not in lattice.pieces:
            extend(at + 1, score + lattice.byte_score * len(unit[at].encode()))

    extend(0, 0.0)
    return sorted(scores, reverse=True)


def test_segmentations_come_in_order_and_restore_the_text(spark, docs, texts, no_docs):
    with open(MODEL, "rb") as file:
        lattice = PieceLattice(file.read())
    rng = random.Random(3)
    short = ["".join(rng.choice("the an\nöin") for _ in range(rng.randrange(1, 11))) for _ in range(60)]
    rows = encode_pieces(spark.createDataFrame(list(enumerate(short)), "doc_id long, text string"), MODEL).collect()
    for row in rows:
        want = _all_segmentations(lattice, " " + short[row["doc_id"]])[:4]
        assert [row["score"], *(a["score"] for a in row["alternatives"])] == pytest.approx(want)
        for other in row["alternatives"]:
            ids = list(row["ids"])
            for at, length, put in reversed(list(zip(other["place"], other["length"], other["ids"]))):
                ids[at:at + length] = put
            assert lattice.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [short[row["doc_id"]]]
    restored = {r["doc_id"]: r["decoded"] for r in decode_pieces(encode_pieces(docs, MODEL), MODEL).collect()}
    assert restored == {i: t or "" for i, t in enumerate(texts)}
    assert encode_pieces(no_docs, MODEL).count() == 0


def test_texts_with_one_segmentation_have_no_second_score(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(MODEL))
    spark.createDataFrame([(1, ""), (2, None), (3, "the words")], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in nbest_pieces(spark, str(tmp_path)).collect()}
    assert [rows[i]["second_score"] is None for i in (1, 2, 3)] == [True, True, False]
    assert all(r["restored"] for r in rows.values())


def test_toxicity_model_separates_held_out_texts(spark, docs, no_docs):
    # Insults and texts are made up for the test.
    rng = random.Random(8)
    bad = ["grumwit", "snorfle", "blatherskite"]

    def text(toxic: int) -> str:
        words = _passage(rng, 30)
        for at in rng.sample(range(30), 3 * toxic):
            words[at] = rng.choice(bad)
        return " ".join(words)

    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = score_toxicity(frame.where("doc_id >= 450"), frame.where("doc_id < 450")).collect()
    assert sum(r["predicted"] == (r["doc_id"] % 3 == 0) for r in scored) >= 147
    assert all(0 <= r["score"] <= 1 for r in scored)
    odd = score_toxicity(docs, frame.where("doc_id < 450"))
    assert odd.count() == docs.count() and odd.where("score IS NULL").count() == 0
    assert {r["score"] for r in score_toxicity(docs, frame.where("label = 0")).collect()} == {0.0}
    assert score_toxicity(no_docs, no_docs.selectExpr("text", "1 AS label")).count() == 0


def test_word_groups_split_at_rows():
    from chargecast.llm.words import word_groups

    column = pa.array(["ab", "cd", None, " e\x0bf "])
    groups = list(word_groups(column))
    assert [g.bounds.tolist() for g in groups] == [[0, 1, 2, 2, 4]]
    assert len(set(groups[0].hashes.tolist())) == 4


@pytest.mark.parametrize("length", [61, 100, 200, 400])
def test_long_benchmark_items_are_found_at_the_edit_limit(length):
    rng = random.Random(length)
    item = _passage(rng, length)
    texts = []
    for i in range(60):
        words = list(item)
        for _ in range(length // 10 if i < 50 else length // 4):
            at = rng.randrange(len(words))
            words[at:at + rng.randrange(2)] = [f"edit{rng.randrange(10 ** 6)}"] * rng.randrange(2)
        texts.append(" ".join(_passage(rng, rng.randrange(90)) + words + _passage(rng, rng.randrange(90))))
    index = ItemIndex([(5, " ".join(item))])
    found = {words.first + row for words in word_groups(pa.array(texts)) for row, items in index.find(words).items() if items}
    assert found == set(range(50))
