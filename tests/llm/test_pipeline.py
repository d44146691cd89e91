from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from swaymeter.sources.scratch import materialize
from swaymeter.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    generate_text,
    collect_sorted_records,
)
from tests.support import assert_tables_equal, collect_sorted_rows

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Intermediate and output column names used by the pipeline stages and their operators.
STAGE_COLUMNS = (
    "original",
    "kept",
    "votes",
    "n_dropped_lines",
    "component_id",
    "threshold",
    "row_key",
    "ids",
)


def make_corpus(spark, rows):
    return create_small_dataframe(
        spark,
        [
            (doc_id, text, "en", source, len(text or ""))
            for doc_id, text, source in rows
        ],
        CORPUS_SCHEMA,
    )


@pytest.fixture(scope="module")
def odd_corpus(spark):
    nullable_columns = {
        "lang": when(col("doc_id") > 3, col("lang")),
        "n_chars": length("text").cast("bigint"),
    }
    extra_columns = {name: lit(7) for name in (*CONFLICTING_COLUMNS, *STAGE_COLUMNS)}
    return materialize(
        make_corpus(spark, make_edge_case_rows())
        .coalesce(2)
        .withColumns(nullable_columns | extra_columns)
    )


def test_each_stage_processes_previous_stage_output(spark, plain_ids):
    clean_texts = {100 + n: generate_text(100, 100 + n) for n in range(40)}
    rows = [
        (doc_id, f"{text}\nAll rights reserved", "ab"[doc_id % 2])
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (200, f"{clean_texts[100]} and more", "b"),
        (201, "buy now " * 50, "a"),
        *make_edge_case_rows()[:8],
    ]
    rows += [(300 + n, generate_text(60, 300), "a") for n in range(5)]
    docs, results = make_corpus(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_corpus(spark, []).dtypes
        docs = materialize(stage(spark, docs, ""))
        results[name] = collect_sorted_records(docs)
    assert [row["doc_id"] for row in results["quality_rules"]] == [
        *clean_texts,
        200,
        *range(300, 305),
    ]
    assert [(row["text"], row["n_chars"]) for row in results["line_dedup"][:40]] == [
        (t, len(t)) for t in clean_texts.values()
    ]
    assert [row["doc_id"] for row in results["near_dedup"]] == [*clean_texts, 300]
    assert Counter(row["source"] for row in results["mixing"]) == {"a": 42, "b": 20}
    assert sum(row["length"] for row in results["packing"]) == sum(
        len(plain_ids(row["text"])) for row in results["mixing"]
    )


def test_dedup_stages_keep_one_copy_and_drop_boilerplate_only_documents(spark):
    rows = [(n, f"{generate_text(60, n)}\nSite map", "a") for n in range(99)] + [
        (99, "Site map", "a")
    ]
    docs = make_corpus(
        spark, rows + [(100 + n, generate_text(60, 100), "a") for n in range(5)]
    )
    for stage in (
        corpus_pipeline.strip_boilerplate,
        corpus_pipeline.drop_near_duplicates,
    ):
        docs = materialize(stage(spark, docs, ""))
    assert collect_sorted_rows(docs.select("doc_id", "text")) == [
        (n, generate_text(60, n)) for n in [*range(99), 100]
    ]


def test_pipeline_produces_no_sequences_when_all_documents_are_low_quality(
    spark, tmp_path
):
    make_corpus(spark, make_edge_case_rows()[:8]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_quality_stage_preserves_prose_among_edge_case_rows(spark, odd_corpus):
    assert_tables_equal(
        corpus_pipeline.keep_good_documents(spark, odd_corpus, ""),
        odd_corpus.where("text LIKE '% the %'"),
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.strip_boilerplate, corpus_pipeline.drop_near_duplicates]
)
def test_dedup_stage_preserves_edge_case_rows(spark, odd_corpus, stage):
    assert_tables_equal(stage(spark, odd_corpus, ""), odd_corpus)


def test_mixing_stage_samples_non_blank_edge_case_rows_unchanged_at_most_twice(
    spark, odd_corpus
):
    sampled_counts = Counter(
        collect_sorted_rows(corpus_pipeline.mix_sources(spark, odd_corpus, ""))
    )
    assert sampled_counts <= Counter(
        2 * collect_sorted_rows(odd_corpus.where(r"text RLIKE '\\S'"))
    )
    assert {source for _, _, _, source, *_ in sampled_counts} == {"site", "other", None}


def test_packing_stage_preserves_all_tokens_of_edge_case_rows(
    spark, odd_corpus, encoder, plain_ids
):
    pieces = collect_sorted_records(
        corpus_pipeline.pack_sequences(spark, odd_corpus, ""), "row_key", "start"
    )
    actual = Counter(
        (doc_id, b"".join(piece["ids"] for piece in doc_pieces))
        for (_, doc_id), doc_pieces in groupby(
            pieces, key=lambda piece: (piece["row_key"], piece["doc_id"])
        )
    )
    expected = (
        (doc_id, np.array(plain_ids(text), encoder.dtype).tobytes())
        for doc_id, text, _ in make_edge_case_rows()
    )
    assert actual == Counter(expected)


def test_quality_stage_handles_empty_input(spark, odd_corpus):
    assert_tables_equal(
        corpus_pipeline.keep_good_documents(spark, odd_corpus.limit(0), ""),
        odd_corpus.limit(0),
    )
