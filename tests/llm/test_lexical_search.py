import random
import re
from collections import Counter
from math import floor, log

import pytest

from swaymeter.llm import lexical_search, queries
from swaymeter.llm.lexical_search import LexicalSearch
from swaymeter.sources.tables import read_table, create_small_dataframe
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text: str | None) -> Counter:
    lowered = (text or "").encode().lower().decode()
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def brute_force_search(items, docs, k=10) -> Counter:
    doc_term_freqs = [
        (doc_id, doc_tf) for doc_id, text, *_ in docs if (doc_tf := terms(text))
    ]
    n_docs = len(doc_term_freqs)
    n_terms = sum(doc_tf.total() for _, doc_tf in doc_term_freqs)
    doc_freqs = Counter(term for _, doc_tf in doc_term_freqs for term in doc_tf)
    idf = {
        term: floor(1000 * log((2 * n_docs + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }

    def compute_bm25(query_tf: Counter, doc_tf: Counter) -> int:
        length_norm = 25 + 75 * doc_tf.total() * n_docs // n_terms
        shared_terms = query_tf.keys() & doc_tf.keys()
        return sum(
            query_tf[t]
            * idf[t]
            * (10**9 * doc_tf[t] // (1000 * doc_tf[t] + 8 * length_norm))
            for t in shared_terms
        )

    rows = Counter()
    for item_id, text in items:
        query_tf = terms(text)
        top_k = sorted(
            (-compute_bm25(query_tf, doc_tf), doc_id)
            for doc_id, doc_tf in doc_term_freqs
            if doc_id is not None
        )[:k]
        rows.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        )
    return rows


def test_query_matches_brute_force_search(spark, study_tables):
    items, docs = (
        read_table(spark, study_tables, name).collect()
        for name in ("benchmark", "documents")
    )
    ranked = queries.benchmark_matches(spark, study_tables)
    assert ranked.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert Counter(collect_sorted_rows(ranked)) == brute_force_search(items, docs)


def test_ties_break_by_lowest_doc_id_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", 300)
    monkeypatch.setattr(lexical_search, "HEAPS_PER_MERGE", 2)
    rng = random.Random(1)
    docs = [
        (n, " ".join(rng.choices("abcdeF", k=rng.randrange(4))), "")
        for n in rng.sample(range(-500, 500), 900)
    ]
    items = [(n, " ".join(rng.choices("abcdefg", k=3))) for n in range(7)]
    corpus = create_small_dataframe(spark, docs, DOCUMENTS_SCHEMA).repartition(5)
    ranked = LexicalSearch(k=3, index_bytes=400).rank(
        create_small_dataframe(spark, items, ITEMS_SCHEMA), corpus
    )
    assert Counter(collect_sorted_rows(ranked)) == brute_force_search(items, docs, k=3)


def test_search_handles_edge_case_items_and_documents(spark):
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ONE one, Ünï"),
        *[(50, generate_text(60, 1))] * 2,
        (51, generate_text(40_000, 5)),
    ]
    items_df = create_small_dataframe(spark, items, ITEMS_SCHEMA).selectExpr(
        "*", "1 AS item_no"
    )
    ranked = LexicalSearch().rank(items_df, make_edge_case_documents(spark))
    assert Counter(collect_sorted_rows(ranked)) == brute_force_search(
        items, make_edge_case_rows()
    )


@pytest.mark.parametrize(
    ("items", "docs"),
    [([], [(1, "a", "")]), ([(1, "a")], []), ([(1, "?")], [(1, None, "")])],
)
def test_returns_no_matches_when_either_input_has_no_terms(spark, items, docs):
    assert (
        LexicalSearch()
        .rank(
            create_small_dataframe(spark, items, ITEMS_SCHEMA),
            create_small_dataframe(spark, docs, DOCUMENTS_SCHEMA),
        )
        .count()
        == 0
    )
