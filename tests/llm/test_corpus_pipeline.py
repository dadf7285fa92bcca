"""The stages of the corpus pipeline on a small table made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_cut_and_encode(spark, tmp_path):
    rng = random.Random(6)

    def words(n: int) -> list[str]:
        return [f"w{rng.randrange(9000)}" for _ in range(n)]

    item, shared, copied = words(30), words(60), words(80)
    texts = [" ".join(words(60)) for _ in range(80)]
    texts += [" ".join(words(40) + ["grumwit", "snorfle"] + words(10)) for _ in range(20)]  # made-up insults
    texts += [" ".join(copied), " ".join(copied), " ".join(words(20) + shared), " ".join(shared + words(20)),
              " ".join(words(9) + item + words(9)), "", None]
    rows = [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(80 <= i < 100)) for i in range(100)], "doc_id long, quality int, toxic int"
                          ).write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(kept["toxicity"].keys() & set(range(80, 100))) <= 2
    assert len(kept["toxicity"]) >= 85
    assert 101 not in kept["near_duplicates"] and 100 in kept["near_duplicates"]
    assert len(kept["repeated_passages"][102].split()) == 20
    assert 104 not in kept["benchmark_leaks"] and {102, 105, 106} <= kept["benchmark_leaks"].keys()
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(kept["benchmark_leaks"])


def _documents(spark, rows):
    return spark.createDataFrame([(i, " ".join(words), "en") for i, words in rows], "doc_id long, text string, lang string")


def test_near_copies_that_share_long_passages_stay_once(spark):
    base = [f"w{i}" for i in range(200)]
    near = [*base[:95], "x1", "x2", *base[97:150], "x3", *base[151:190], "x4", "x5", "x6", *base[193:]]
    shingles = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in (base, near)]
    assert 0.8 <= len(shingles[0] & shingles[1]) / len(shingles[0] | shingles[1]) < 0.85
    docs = corpus_pipeline.drop_near_duplicates(spark, _documents(spark, [(1, base), (2, near)]), "")
    assert [(r["doc_id"], r["text"]) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()] == [
        (1, " ".join(base))]


def test_rows_delivered_twice_stay_once_and_whole(spark):
    words = [[f"{c}{i}" for i in range(60)] for c in "abc"]
    docs = _documents(spark, [(1, words[0]), (1, words[0]), (None, words[1]), (None, words[1]), (None, words[2])])
    kept = corpus_pipeline.cut_repeated_passages(spark, corpus_pipeline.drop_near_duplicates(spark, docs, ""), "")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [
        (0, " ".join(words[1])), (0, " ".join(words[2])), (1, " ".join(words[0]))]
