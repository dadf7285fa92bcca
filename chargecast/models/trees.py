"""Tree ensembles with MLlib: random forests and gradient-boosted trees.

These fit one data frame of any length. ``grow`` fits all hourly series together, with the same settings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = "features"
LABEL = "label"

# Forest settings: 100 trees, fixed seed, every feature considered at each split. Trees grow until
# their leaves hold fewer than ten rows, the usual size for regression forests (five rows a side);
# the depth is the largest that MLlib allows.
FOREST_TREES = 100
FOREST_DEPTH = 30
FOREST_LEAF_ROWS = 5
# Memory per task for one aggregation of split statistics. It decides how many nodes are split at
# once, never the result.
TREE_MEMORY_MB = 32
SEED = 42
# Boosting settings: at most 100 rounds at rate 0.1; stop after 10 rounds without gain.
BOOST_ROUNDS = 100
BOOST_RATE = 0.1
BOOST_PATIENCE = 10
BOOST_DEPTH = 6
# Share of the training rows used to fit before choosing the round count.
BOOST_FIT_SHARE = 0.8


def assembler(feature_names: Sequence[str]) -> VectorAssembler:
    """One fixed feature order for training and scoring."""
    return VectorAssembler(inputCols=list(feature_names), outputCol=FEATURES, handleInvalid="keep")


def _forest(feature_names: Sequence[str], depth: int) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol=FEATURES, labelCol=LABEL, numTrees=FOREST_TREES, seed=SEED, maxDepth=depth,
        minInstancesPerNode=FOREST_LEAF_ROWS, featureSubsetStrategy="all", subsamplingRate=1.0, bootstrap=True, maxMemoryInMB=TREE_MEMORY_MB,
    )


def fit_forest(train: DataFrame, feature_names: Sequence[str], depth: int = FOREST_DEPTH) -> PipelineModel:
    """Fit assembler + forest on one series' training rows (``label`` column required)."""
    from pyspark.ml import Pipeline

    return Pipeline(stages=[assembler(feature_names), _forest(feature_names, depth)]).fit(train)


def _boost(rounds: int) -> GBTRegressor:
    return GBTRegressor(featuresCol=FEATURES, labelCol=LABEL, maxIter=rounds, stepSize=BOOST_RATE, seed=SEED,
                        maxDepth=BOOST_DEPTH, lossType="squared", maxMemoryInMB=TREE_MEMORY_MB)


def best_round(errors: Sequence[float], patience: int = BOOST_PATIENCE) -> int:
    """Round count (1-based) with the lowest validation error, scanning until ``patience``
    rounds pass without improvement."""
    return _scan_rounds(errors, patience)[0]


def _scan_rounds(errors: Sequence[float], patience: int) -> tuple[int, bool]:
    """(best round count, whether patience ran out within ``errors``)."""
    best, best_i = float("inf"), 0
    for i, e in enumerate(errors):
        if e < best:
            best, best_i = e, i
        elif i - best_i >= patience:
            return best_i + 1, True
    return best_i + 1, False


# Probe sizes tried in turn: boosting is deterministic here (no subsampling), so the
# first rounds of a longer fit equal a shorter fit, and a short probe that already
# ran out of patience gives the same answer as the full one.
PROBE_ROUNDS = (25, BOOST_ROUNDS)


def fit_boosted(train: DataFrame, feature_names: Sequence[str], order_col: str = "row_number") -> tuple[PipelineModel, int]:
    """Boosted trees with early stopping inside the training rows.

    The earliest ``BOOST_FIT_SHARE`` of the training rows (by ``order_col``)
    fit up to ``BOOST_ROUNDS`` rounds; the later rows pick the round count by
    RMSE with patience; the final model is refitted on all training rows with
    that many rounds.
    """
    from pyspark.ml import Pipeline

    n = train.count()
    cut = max(1, int(n * BOOST_FIT_SHARE))
    asm = assembler(feature_names)
    fit_part = train.where(F.col(order_col) <= cut)
    valid_part = train.where(F.col(order_col) > cut)
    rounds = 1
    if valid_part.limit(1).count() > 0:
        valid_vectors = asm.transform(valid_part)
        for size in PROBE_ROUNDS:
            probe = Pipeline(stages=[asm, _boost(size)]).fit(fit_part)
            errors = probe.stages[-1].evaluateEachIteration(valid_vectors, "squared")
            rounds, stopped = _scan_rounds(errors, BOOST_PATIENCE)
            if stopped:
                break
    final = Pipeline(stages=[asm, _boost(rounds)]).fit(train)
    return final, rounds
