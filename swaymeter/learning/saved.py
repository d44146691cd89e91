"""Score and explain windows using a model table that holds one row of parameters per model file."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, isnan, lit, posexplode

from swaymeter.functions.arrays import from_matrix, reuse_freed_memory, to_matrix
from swaymeter.learning.attribution import Explainer, node_covers, prediction_changes
from swaymeter.learning.classifier import count_correct_by_model
from swaymeter.learning.scoring import Layer, Scaler, Scorer, log_loss
from swaymeter.learning.trees import LEAF, Trees
from swaymeter.operators.importance import (
    compute_permutation_importance,
    with_permuted_features,
)
from swaymeter.operators.partitioning import repartition_by_key
from swaymeter.sources.scratch import materialize
from swaymeter.sources.tables import union_by_name, create_small_dataframe
from swaymeter.study import MODEL_FILE_SUFFIX

DENSE_KINDS = ("linear", "network")
TREE_KINDS = ("forest", "boosted")
ALL_KINDS = DENSE_KINDS + TREE_KINDS

# Maximum number of model parameters sent to the tasks in one batch (128 MB).
MAX_SHIPPED_NUMBERS = 16_000_000

_PARAM_COUNT_SQL = "7L * size(flatten(trees)) + aggregate(flatten(layers), 100L, (sum, unit) -> sum + size(unit.weights) + 1)"


def filter_current_models(
    models: DataFrame, kinds: Sequence[str] = ALL_KINDS
) -> DataFrame:
    """Return the models of the given kinds, excluding backups and other unrelated files."""
    return models.where(
        col("model_file").endswith(MODEL_FILE_SUFFIX) & col("kind").isin(*kinds)
    )


def _parse_trees(tree_array: pa.ListArray) -> Trees:
    sizes = tree_array.value_lengths().to_numpy()
    nodes = tree_array.flatten()
    position = np.arange(len(nodes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    feature, left, right, threshold, gain, value = (
        nodes.field(name).to_numpy(zero_copy_only=False)
        for name in (
            "feature",
            "left_node",
            "right_node",
            "threshold",
            "gain",
            "leaf_value",
        )
    )
    left, right = (
        np.where(feature == LEAF, 0, child - position).astype(np.int32)
        for child in (left, right)
    )
    return Trees(
        np.repeat(np.arange(len(sizes)), sizes),
        feature,
        left,
        right,
        threshold,
        gain,
        value,
    )


def _build_scorer(model: pa.StructScalar) -> Scorer:
    kind = model["kind"].as_py()
    scaler_params = model["scaler"].as_py()
    scaler = scaler_params and Scaler(
        np.array(scaler_params["means"]), np.array(scaler_params["scales"])
    )
    if kind in TREE_KINDS:
        return Scorer(kind, scaler, trees=_parse_trees(model["trees"].values))
    layers = tuple(
        Layer(
            np.array([unit["weights"] for unit in units]),
            np.array([unit["bias"] for unit in units]),
        )
        for units in model["layers"].as_py()
    )
    return Scorer(kind, scaler, layers=layers)


def load_scorers(models: DataFrame) -> dict[str, Scorer]:
    """Collect the models to the driver as one scorer per model file. Their total size must be small."""
    rows = (
        model
        for batch in models.toArrow().to_batches()
        for model in batch.to_struct_array()
    )
    return {model["model_file"].as_py(): _build_scorer(model) for model in rows}


def _apply_models_in_batches(
    models: DataFrame, apply: Callable[[dict[str, Scorer]], DataFrame]
) -> DataFrame:
    """Apply the models in size-limited batches, with one pass over the windows per batch."""
    batches, batch_params = [[]], 0
    for name, n_params in sorted(
        models.select("model_file", expr(_PARAM_COUNT_SQL)).collect()
    ):
        if batch_params and batch_params + n_params > MAX_SHIPPED_NUMBERS:
            batches, batch_params = [*batches, []], 0
        batches[-1].append(name)
        batch_params += n_params
    results = (
        apply(load_scorers(models.where(col("model_file").isin(names))))
        for names in batches
    )
    return (
        next(results)
        if len(batches) == 1
        else union_by_name(*map(materialize, results))
    )


def score_windows(
    windows: DataFrame, models: DataFrame, with_cutoff: bool = False
) -> DataFrame:
    """Return one row per window and ``model_file``, with ``score`` and ``prediction`` in place of ``features``.

    The optional ``cutoff`` column is the decision threshold: a score above it predicts 1.
    """

    def apply(scorers: dict[str, Scorer]) -> DataFrame:
        @arrow_udf("array<double>")
        def score_batch(features: pa.Array) -> pa.Array:
            matrix = to_matrix(features)
            return from_matrix(
                np.reshape(
                    [scorer(matrix) for scorer in scorers.values()], (-1, len(matrix))
                ).T
            )

        names = lit(list(scorers)).cast("array<string>")
        cutoffs = lit([scorer.cutoff for scorer in scorers.values()]).cast(
            "array<double>"
        )
        other_cols = windows.drop("features").columns
        return windows.select(
            *other_cols, posexplode(score_batch("features")).alias("model_no", "score")
        ).select(
            names[col("model_no")].alias("model_file"),
            *other_cols,
            "score",
            ((col("score") > cutoffs[col("model_no")]) & ~isnan("score"))
            .cast("int")
            .alias("prediction"),
            *([cutoffs[col("model_no")].alias("cutoff")] if with_cutoff else []),
        )

    return _apply_models_in_batches(models, apply)


def staged_losses(windows: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the mean log loss per boosted model and ``side`` after each boosting iteration."""

    def apply(scorers: dict[str, Scorer]) -> DataFrame:
        def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sides = batch["side"].dictionary_encode()
                features = to_matrix(batch["features"])
                label = batch["label"].to_numpy()
                for side_idx, side in enumerate(sides.dictionary.to_pylist()):
                    mask = sides.indices.to_numpy() == side_idx
                    for name, scorer in scorers.items():
                        sums = _loss_sums(scorer, features[mask], label[mask])
                        columns = {
                            "model_file": [name],
                            "side": [side],
                            "n": [int(mask.sum())],
                        }
                        yield pa.record_batch(
                            columns | {"sums": from_matrix(sums[None])}
                        )

        inputs = windows.select("side", "label", "features")
        return inputs.mapInArrow(
            sum_losses, "model_file string, side string, n bigint, sums array<double>"
        )

    return (
        _apply_models_in_batches(models, apply)
        .select("model_file", "side", "n", posexplode("sums").alias("iter", "loss"))
        .groupBy("model_file", "side", "iter")
        .agg((F.sum("loss") / F.sum("n")).alias("logloss"))
    )


def _loss_sums(scorer: Scorer, features: np.ndarray, label: np.ndarray) -> np.ndarray:
    scores, sums = np.zeros(len(label)), []
    for leaves in scorer.trees.reached(scorer.inputs(features)):
        scores += scorer.trees.value[leaves]
        sums.append(log_loss(scores, label).sum())
    return np.array(sums)


def permutation_importances(
    windows: DataFrame, models: DataFrame, names: Sequence[str], repeats: int
) -> DataFrame:
    """Compute each model's accuracy drop when a feature is permuted. All models use the same permutations."""
    permuted = with_permuted_features(windows, repeats)
    counts = _apply_models_in_batches(
        models, lambda scorers: count_correct_by_model(permuted, scorers)
    )
    return compute_permutation_importance(
        counts.withColumnRenamed("model", "model_file"), names, by=["model_file"]
    )


def prediction_change_shares(
    train: DataFrame, models: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Compute ``prediction_change`` on the training set, and its percentage share, per tree model and feature."""

    def apply(scorers: dict[str, Scorer]) -> DataFrame:
        rows = []
        for model_file, covers in node_covers(train, scorers).items():
            changes = prediction_changes(
                scorers[model_file].trees, covers, len(names)
            ).tolist()
            rows += [
                (model_file, name, val, 100 * val / (sum(changes) or 1))
                for name, val in zip(names, changes)
            ]
        schema = "model_file string, feature string, prediction_change double, importance double"
        return create_small_dataframe(train.sparkSession, rows, schema)

    return _apply_models_in_batches(models, apply)


def explain_scores(
    windows: DataFrame, train: DataFrame, models: DataFrame
) -> DataFrame:
    """Decompose each tree model's ``score`` for each window into a ``base_value`` and feature ``contributions``.

    The contributions are Shapley values, with absent features marginalized using the training set's node covers.
    Only the models are sent to every task.
    """

    def apply(scorers: dict[str, Scorer]) -> DataFrame:
        covers = node_covers(train, scorers)

        def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reuse_freed_memory()
            explainers = {
                name: Explainer.of(scorer, covers[name])
                for name, scorer in scorers.items()
            }
            for batch in batches:
                features = to_matrix(batch["features"])
                for name, explainer in explainers.items():
                    yield pa.record_batch(
                        {
                            "model_file": pa.repeat(name, len(batch)),
                            "window_id": batch["window_id"],
                            "score": explainer.scorer(features),
                            "base_value": pa.repeat(explainer.base_value, len(batch)),
                            "contributions": from_matrix(
                                explainer.contributions(features)
                            ),
                        }
                    )

        schema = "model_file string, window_id bigint, score double, base_value double, contributions array<double>"
        return repartition_by_key(
            windows.select("window_id", "features"), "window_id"
        ).mapInArrow(explain, schema)

    return _apply_models_in_batches(models, apply)
