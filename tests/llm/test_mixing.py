import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from swaymeter.llm import queries, queries_sql
from swaymeter.llm.mixing import DataMixture, allocate_budget
from swaymeter.llm.text import WORD_PATTERN
from tests.llm.corpus import (
    collect_column,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    get_formatted_plan,
    collect_sorted_records,
)
from tests.support import assert_tables_equal, run_sql

WEIGHTS = {"hot": 1, "small": 1, None: 2}


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot"] * 6000 + ["small"] * 50 + [None] * 3000 + ["unweighted"] * 10
    return documents(spark, ["w " * (n % 23) for n in range(len(sources))], sources)


def test_excess_budget_is_redistributed_from_capped_sources():
    sizes = {"a": 10, "b": 30, "c": 1000, "d": 0, "e": 5}
    weights = {"a": 3, "b": 1, "c": 1, "d": 1}
    assert allocate_budget(sizes, weights, Fraction(200), 2) == {
        "a": 20,
        "b": 60,
        "c": 120,
        "d": 0,
        "e": 0,
    }
    assert allocate_budget(sizes, weights, Fraction(10**6), 2)["c"] == 2000


def test_threshold_sampling_matches_sorting_by_hash(spark, docs):
    sample_keys = docs.select(
        "doc_id",
        shiftrightunsigned(xxhash64(lit(42), "doc_id", "text"), 4).alias("lot"),
    )
    rows = collect_sorted_records(
        DataMixture(WEIGHTS, 0.8, 2)
        .allocate(docs)
        .join(sample_keys, "doc_id")
        .where("size > 0"),
        "source",
        "lot",
    )
    for _, source_rows in groupby(rows, key=lambda row: row["source"]):
        repeated_rows = list(source_rows) * 2
        target_errors = [
            abs(total - repeated_rows[0]["target"])
            for total in accumulate((row["size"] for row in repeated_rows), initial=0)
        ]
        n_sampled = sum(row["copies"] for row in repeated_rows) // 2
        assert target_errors[n_sampled] == min(target_errors)
        assert Counter(
            {row["doc_id"]: row["copies"] for row in repeated_rows}
        ) == Counter(row["doc_id"] for row in repeated_rows[:n_sampled])


def test_allocation_is_monotonic_in_budget_and_sample_matches_allocation(docs):
    small_copies, large_copies = (
        collect_column(DataMixture(WEIGHTS, budget, 2).allocate(docs), "copies")
        for budget in (0.3, 0.9)
    )
    sampled = DataMixture(WEIGHTS, 0.9, 2).take(docs.coalesce(1))
    assert all(
        n_small <= n_large for n_small, n_large in zip(small_copies, large_copies)
    )
    assert Counter(collect_column(sampled, "doc_id")) == Counter(
        dict(enumerate(large_copies))
    )
    assert "Sort" not in get_formatted_plan(sampled)


def test_query_sizes_and_targets_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    allocated = queries.mixture_allocation(spark, data_dir).select(
        "doc_id", "size", "source_size", "target"
    )
    assert_tables_equal(allocated, run_sql(queries_sql.MIXTURE_TARGETS, data_dir))


def test_mixing_preserves_non_blank_edge_case_rows_and_handles_empty_input(spark):
    docs = make_edge_case_documents(spark)
    full_mixture = DataMixture({"site": 1, "other": 1, None: 1})
    assert_tables_equal(full_mixture.take(docs), docs.where(r"text RLIKE '\\S'"))
    assert full_mixture.allocate(docs.limit(0)).count() == 0


def test_allocation_includes_null_texts_and_duplicate_rows(spark):
    allocated = DataMixture(
        {"site": 1, "other": 1, None: 1}, budget=2, max_epochs=2
    ).allocate(make_edge_case_documents(spark))
    sizes = [
        (doc_id, len(re.findall(WORD_PATTERN, text or "")))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    actual = Counter(
        (row["doc_id"], row["size"], row["taken"])
        for row in collect_sorted_records(allocated)
    )
    assert actual == Counter((doc_id, size, 2 * size) for doc_id, size in sizes)
