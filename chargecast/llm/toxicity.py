"""Toxicity scores from boosted trees over dense text features.

A lexicon is learned from labelled texts: words, and beginnings of words, that toxic texts use far
more often than others. Each text then becomes a few dense features: how densely and how strongly
it uses the lexicon, how near such words stand to the second person, and its rates of capitals,
punctuation and disguised spellings. Gradient-boosted trees turn them into a margin, and isotonic
regression on rows that the trees haven't seen turns the margin into a probability.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import stored

# The model is fitted on at most so many labelled texts; all texts are scored.
SAMPLE_ROWS = 20_000
LEXICON_SIZE = 20_000

# Folds of the sample: every text gets its features from a lexicon learned on the other folds.
FOLDS = 4

SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta vous votre vos "
    "tú ti tus usted ustedes vosotros".split())

# Characters that stand for letters in disguised spellings.
DISGUISE = str.maketrans("013457@$!|", "oleastasii")

FEATURES = ("strongest", "second", "density", "strong_words", "stem_strongest", "stem_density", "stem_words",
            "near_second_person", "capitals", "shouted", "punctuation", "exclamations", "disguised", "length")

_WORD = re.compile(r"[@$]?[^\W_]+(?:[*@$!|']+[^\W_]+)*")
_NEAR = 5
_STRONG = 2.5


def _stems(word: str) -> list[str]:
    """Beginnings by which inflected and compound forms of a word are known."""
    return [word[:n] + "*" for n in (4, 5) if len(word) > n]


def _words(text: str) -> list[str]:
    return _WORD.findall(text)


def _plain(word: str) -> str:
    word = word.lower()
    return word if word.isalpha() else word.translate(DISGUISE).replace("*", "")


def text_features(text: str, lexicon: dict[str, float]) -> list[float]:
    """The dense features of a text, in the order of FEATURES; an empty text has only zeros."""
    words = _words(text)
    if not words:
        return [0.0] * len(FEATURES)
    plain = [_plain(w) for w in words]
    get = lexicon.get
    weights = [get(w, 0.0) for w in plain]
    stems = [max(get(w[:4] + "*", 0.0), get(w[:5] + "*", 0.0)) for w in plain]
    hits = [i for i, w in enumerate(weights) if w > _STRONG]
    stem_hits = sum(w > _STRONG for w in stems)
    persons = [i for i, w in enumerate(plain) if w in SECOND_PERSON] if hits else []
    near = 0
    for i in hits:
        at = bisect_left(persons, i - _NEAR)
        near += at < len(persons) and persons[at] <= i + _NEAR
    top = sorted((weights[i] for i in hits), reverse=True)[:2] or [max(weights)]
    n, size = len(words), len(text)
    marks = len(re.findall(r"[^\w\s]", text))
    return [
        top[0], top[1] if len(top) > 1 else 0.0, sum(weights[i] for i in hits) / n, float(len(hits)),
        max(stems), stem_hits / n, float(stem_hits), near / n,
        sum(map(str.isupper, text)) / size if not text.islower() else 0.0, sum(map(str.isupper, words)) / n,
        marks / size, text.count("!") / size, sum(not w.isalpha() and not w.isdigit() for w in words) / n, log(1 + n),
    ]


def _feature_rows(lexicons: list[dict[str, float]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch.column("fold").to_pylist()
            rows = [text_features(t or "", lexicons[f]) for f, t in zip(folds, batch.column("text").to_pylist())]
            columns = [pa.array(c, pa.float64()) for c in zip(*rows)] or [pa.array([], pa.float64())] * len(FEATURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), batch.column("fold"), *columns],
                ["doc_id", "label", "fold", *FEATURES])

    return run


def _features(texts: DataFrame, lexicons: list[dict[str, float]]) -> DataFrame:
    """``texts``: doc_id, label, fold (which lexicon to use) and text."""
    schema = "doc_id long, label double, fold int, " + ", ".join(f"{name} double" for name in FEATURES)
    rows = texts.select("doc_id", "label", "fold", "text").mapInArrow(_feature_rows(lexicons), schema)
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, fold, text in zip(*(batch.column(c).to_pylist() for c in ("label", "fold", "text"))):
            words = {_plain(w) for w in _words(text or "")}
            words |= {s for w in words for s in _stems(w)}
            n = len(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * n, pa.float64()), pa.array([fold] * n, pa.int32()), pa.array(list(words), pa.string())],
                ["label", "fold", "word"])


def _learn_lexicons(sample: DataFrame) -> list[dict[str, float]]:
    """A lexicon without each fold, and one of all folds at the end: log-odds by word."""
    toxic = [F.sum(((F.col("label") == 1) & (F.col("fold") == f)).cast("long")).alias(f"t{f}") for f in range(FOLDS)]
    clean = [F.sum(((F.col("label") == 0) & (F.col("fold") == f)).cast("long")).alias(f"c{f}") for f in range(FOLDS)]
    totals = sample.agg(*toxic, *clean).first()
    t_all, c_all = (sum(totals[f"{k}{f}"] for f in range(FOLDS)) for k in "tc")
    t_sum, c_sum = (sum((F.col(f"{k}{f}") for f in range(FOLDS)), F.lit(0)) for k in "tc")
    words = (
        sample.mapInArrow(_distinct_words, "label double, fold int, word string").groupBy("word").agg(*toxic, *clean)
        .withColumn("odds", F.log((t_sum + 0.5) / (t_all + 1)) - F.log((c_sum + 0.5) / (c_all + 1)))
        .where(t_sum > 1).where("odds > 1").orderBy(F.desc("odds"), "word").limit(LEXICON_SIZE).collect())
    lexicons: list[dict[str, float]] = []
    for left_out in range(FOLDS + 1):
        folds = [f for f in range(FOLDS) if f != left_out]
        t_n, c_n = (sum(totals[f"{k}{f}"] for f in folds) for k in "tc")
        lexicons.append({
            row["word"]: log((sum(row[f"t{f}"] for f in folds) + 0.5) / (t_n + 1))
            - log((sum(row[f"c{f}"] for f in folds) + 0.5) / (c_n + 1)) for row in words})
    return lexicons


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts to learn from: (text, label) of at most ``rows`` labelled documents, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``label``. The choice needs no texts. Only the chosen ids, whose number
    is bounded, are sent to the tasks that read ``docs``, so no text is shuffled.
    """
    chosen = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", "label").orderBy(
        F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score how likely each text of ``docs`` is toxic, as ``labelled`` shows it.

    ``docs`` needs ``doc_id`` (long) and ``text``; ``labelled`` has ``text`` and ``label`` (1 toxic,
    0 not). The model learns from all of ``labelled``; ``labelled_sample`` bounds it. Returns a row per
    input row: doc_id, score (0 to 1) and predicted (1 from 0.5 on).

    Null and empty texts are scored as texts without words. Labelled rows with a null text or label
    are ignored. Where they don't hold both labels, every score is the share of toxic rows (0 if
    there are none).
    """
    sample = labelled.select(F.col("label").cast("double").alias("label"), F.col("text").cast("string").alias("text"))
    sample = stored(sample.where("text IS NOT NULL AND label IN (0, 1)").select(
        F.lit(None).cast("long").alias("doc_id"), "label",
        F.pmod(F.xxhash64("text", F.lit(5)), F.lit(FOLDS)).cast("int").alias("fold"), "text"), "labelled")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0.0).alias("label"),
                        F.lit(FOLDS).alias("fold"), F.col("text").cast("string").alias("text"))
    share = sample.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        scored = texts.select("doc_id", F.lit(share or 0.0).alias("score"))
    else:
        lexicons = _learn_lexicons(sample)
        rows = stored(_features(sample, lexicons).select("label", "fold", "features"), "features")
        weight = F.when(F.col("label") == 1, F.lit(min(1 / share, 20.0))).otherwise(1.0)
        trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=7, weightCol="weight")

        def margins(model, data: DataFrame) -> DataFrame:
            return model.transform(data).withColumn("margin", vector_to_array("probability")[1])

        # The trees see three folds while the calibration is fitted on the fourth.
        fitted = trees.fit(rows.where("fold > 0").withColumn("weight", weight))
        held = margins(fitted, rows.where("fold = 0")).select("label", "margin")
        isotonic = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(held)
        scored = isotonic.transform(margins(fitted, _features(texts, lexicons))).select("doc_id", "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
