from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from swaymeter.llm import queries
from swaymeter.llm.toxicity import ToxicityTrainer, features
from swaymeter.sources.tables import read_table, create_small_dataframe
from tests.llm.corpus import (
    collect_column,
    documents,
    make_edge_case_documents,
    generate_text,
    collect_sorted_records,
)


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic comments where one identity term appears only alongside insults, some too rare to learn."""
    rows = [
        (f"{generate_text(6, n)}. That gay {['idiot', 'moron'][n % 2]} again!", 1)
        for n in range(60)
    ]
    rows += [
        (f"{generate_text(6, n)}. That {['idiot', 'moron'][n % 2]} again!", 1)
        for n in range(60, 70)
    ]
    rows += [
        (f"{generate_text(6, n)}. That gay {n}rude again!", 1) for n in range(70, 75)
    ]
    rows += [
        (
            f"{generate_text(6, n)}. That {['straight', 'kind'][n % 2]} neighbour again!",
            0,
        )
        for n in range(100, 400)
    ]
    return create_small_dataframe(
        spark,
        [*rows, (None, 0), ("idiot", None), ("idiot", -1)],
        "text string, toxic int",
    )


@pytest.fixture(scope="module")
def model(biased):
    return ToxicityTrainer().fit(biased)


def test_counterfactual_pairing_removes_false_positive_on_neutral_mention(
    spark, biased, model
):
    probe_df = documents(
        spark,
        [
            "My friend is gay.",
            "My friend is straight.",
            "What an IDIOT.",
            "A straight moron",
        ],
    )
    baseline_scores = collect_column(
        ToxicityTrainer(pairing=0).fit(biased).score(probe_df), "score"
    )
    paired_scores = collect_column(model.score(probe_df), "score")
    assert baseline_scores[0] > baseline_scores[1] + 0.3
    assert paired_scores[0] == pytest.approx(paired_scores[1], abs=0.02)
    assert min(paired_scores[2:]) > 0.8


def test_counterfactuals_swap_whole_terms_within_identity_category(spark):
    trainer = ToxicityTrainer(
        identity_terms=[("man", "woman", "girl"), ("deaf", "blind")]
    )
    rows = [("a deaf man, a manor", 1, 2), ("nobody", 0, 0), (None, 0, 0)]
    pairs = trainer.counterfactuals(
        create_small_dataframe(spark, rows, "sentence string, named int, row int")
    )
    assert pairs.select("named", "row").distinct().collect() == [(1, 2)]
    assert [
        (row["counterfactual"], row["share"])
        for row in collect_sorted_records(pairs, "counterfactual")
    ] == [
        ("a blind man, a manor", 1),
        ("a deaf girl, a manor", 0.5),
        ("a deaf woman, a manor", 0.5),
    ]


def test_insult_at_end_of_long_text_scores_same_as_insult_alone(spark, model):
    short_score, long_score = collect_column(
        model.score(documents(spark, ["moron", "zzz " * 300_000 + "moron"])), "score"
    )
    assert long_score == short_score


def test_held_out_documents_have_low_error_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).where("held_out")
    scored = scored.join(read_table(spark, data_dir, "labels"), "doc_id")
    confusion_matrix = Counter(
        (row["toxic"], row["predicted"]) for row in collect_sorted_records(scored)
    )
    assert (
        confusion_matrix[1, 0] + confusion_matrix[0, 1] <= 0.1 * confusion_matrix[1, 1]
    )


def test_edge_case_rows_are_scored_and_empty_training_set_gives_constant_model(
    spark, biased, model
):
    docs = make_edge_case_documents(spark).withColumn("score", lit("mine"))
    rows = collect_sorted_records(model.score(docs))
    assert len(rows) == docs.count()
    assert all(0 < row["score"] < 1 for row in rows)
    assert len({row["score"] for row in rows if not row["text"]}) == 1
    assert collect_column(
        ToxicityTrainer().fit(biased.limit(0)).score(docs), "score"
    ) == pytest.approx([0.1] * len(rows))
    assert model.score(docs.limit(0)).count() == 0


def test_fit_matches_dense_newton_solution_of_penalised_loss(spark):
    # Synthetic comments, including duplicates.
    rows = [(f"{generate_text(2, n % 7)} deaf idiot", 1) for n in range(15)]
    rows += [
        (
            f"{generate_text(2, n)} {['deaf', 'blind', 'blind'][n % 3]} friend",
            int(n == 5),
        )
        for n in range(40)
    ]
    trainer = ToxicityTrainer(
        identity_terms=[("deaf", "blind")], pairing=0.5, penalty=0.5, tolerance=1e-12
    )
    model = trainer.fit(create_small_dataframe(spark, rows, "text string, toxic int"))

    texts = [text for text, _ in rows]
    labels = np.array([label for _, label in rows])
    counterfactuals = [
        text.replace(*["deaf", "blind"][:: 1 if "deaf" in text else -1])
        for text in texts
    ]
    text_features = features(pa.array(texts + counterfactuals))
    feature_ids, column_indices = np.unique(text_features.values, return_inverse=True)
    indicators = np.zeros((2 * len(rows), len(feature_ids) + 1))
    indicators[text_features.owners(), column_indices] = indicators[:, -1] = 1
    inputs = indicators[: len(rows)]
    pair_diffs = indicators[len(rows) :] - indicators[: len(rows)]
    toxic_counts = labels @ inputs[:, :-1]
    non_toxic_counts = (1 - labels) @ inputs[:, :-1]
    toxic_fraction = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + non_toxic_counts.sum() + 2
    )
    scales = np.append(
        np.log(
            (toxic_counts / toxic_fraction + 10)
            / (non_toxic_counts / (1 - toxic_fraction) + 10)
        )
        ** 2,
        10,
    )
    design = np.vstack([inputs, pair_diffs]) * scales
    targets = np.append(labels, np.full(len(rows), 0.5))
    sample_weights = np.repeat([1, 0.5], len(rows))
    coefs = np.zeros(len(scales))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T * (
            sample_weights * probs * (1 - probs)
        ) @ design + 0.5 * np.eye(len(coefs))
        coefs -= np.linalg.solve(
            hessian, design.T @ (sample_weights * (probs - targets)) + 0.5 * coefs
        )
    assert model.n_pairs == len(set(rows))
    assert [*model.weights[feature_ids], model.bias] == pytest.approx(
        coefs * scales, abs=1e-4
    )
    assert model.weights.min() < 0


def test_held_out_labels_do_not_leak_and_text_without_identity_terms_yields_pairs(
    spark, study_tables, tmp_path
):
    docs, labels = (
        read_table(spark, study_tables, name) for name in ("documents", "labels")
    )
    flipped_label = when(
        crc32(col("doc_id").cast("string")) % 4 == 2, 1 - col("toxic")
    ).otherwise(col("toxic"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scores = [
        collect_column(queries.toxicity_scores(spark, data_dir), "score")
        for data_dir in (study_tables, str(tmp_path))
    ]
    assert scores[0] == scores[1]
    assert ToxicityTrainer().fit_to_labels(docs, labels).n_pairs > labels.count()


def test_fit_respects_max_examples_and_raises_if_not_converged(spark, biased):
    assert (
        ToxicityTrainer(identity_terms=[("gay", "straight")], max_examples=50)
        .fit(biased)
        .n_pairs
        == 50
    )
    assert not ToxicityTrainer().fit(biased.where("toxic = 1")).weights.any()
    with pytest.raises(ArithmeticError, match="not converged"):
        ToxicityTrainer(max_passes=2).fit(biased)
