import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from swaymeter.llm import queries
from swaymeter.llm.components import EDGE_SCHEMA, connected_components
from swaymeter.llm.minhash import MinHash
from swaymeter.llm.near_dedup import NearDuplicates
from swaymeter.llm.text import WORD_PATTERN
from swaymeter.sources.tables import read_table, create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    generate_words,
    collect_sorted_records,
)
from tests.support import assert_tables_equal, collect_sorted_rows


def get_shingles(text: str | None) -> set[tuple]:
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_deduplicate(
    texts: dict[int, str | None], threshold_pct: int
) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    candidate_pairs = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if not shingles[a].isdisjoint(shingles[b])
    )
    edges = (
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    )
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(shingles, edges).items()
    ]


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimate_corrects_for_hash_collisions(bits):
    minhash = MinHash(n_hashes=4096, bits=bits)
    words = generate_words(3000, 0)
    texts = [" ".join(words[shift : shift + 1000]) for shift in (0, 50, 300, 700, 2000)]
    signatures = minhash.pack(minhash.minima(minhash.shingle_sets(pa.array(texts))))
    exact_jaccard = [
        len(get_shingles(texts[0]) & get_shingles(text))
        / len(get_shingles(texts[0]) | get_shingles(text))
        for text in texts
    ]
    assert signatures[0].nbytes == 4096 * bits // 8
    np.testing.assert_allclose(
        minhash.estimate(signatures[0], signatures), exact_jaccard, atol=0.05
    )


def test_groups_spanning_multiple_cells_match_brute_force(spark, without_broadcasts):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Ü",
        "ü",
        "a b c",
        "a  B\nc",
        "a b",
    ]
    for n in range(150):
        words = generate_words(150, 1)
        for index in rng.sample(range(150), n % 4):
            words[index] = f"edit{rng.randrange(3)}"
        texts.append(" ".join(words))
    texts += [
        " ".join(generate_words(400, 2)[shift : shift + 100])
        for shift in range(0, 200, 5)
    ]
    texts += [
        " ".join(generate_words(104, seed)[:length])
        for seed, prefix_length in ((3, 89), (4, 88))
        for length in (104, prefix_length)
    ]
    rng.shuffle(texts)
    actual = NearDuplicates(MinHash(0.85), cell_docs=8).components(
        documents(spark, texts)
    )
    assert collect_sorted_rows(actual) == brute_force_deduplicate(
        dict(enumerate(texts)), 85
    )


def test_contraction_finds_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, 999 - n) for n in range(200)]
        + [(-5, -5)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    actual = connected_components(
        create_small_dataframe(spark, edges, EDGE_SCHEMA), task_links=120
    )
    assert dict(collect_sorted_rows(actual)) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_query_matches_brute_force_deduplication(spark, study_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in collect_sorted_records(read_table(spark, study_tables, "documents"))
    }
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, study_tables)
    ) == brute_force_deduplicate(texts, 85)


def test_drops_only_near_duplicate_among_edge_case_rows_and_handles_empty_input(spark):
    docs = make_edge_case_documents(spark).selectExpr("*", "'mine' AS component_id")
    near_duplicate = create_small_dataframe(
        spark, [(99, generate_text(39_000, 5))], "doc_id bigint, text string"
    )
    assert_tables_equal(
        NearDuplicates().drop(
            docs.unionByName(near_duplicate, allowMissingColumns=True)
        ),
        docs,
    )
    assert NearDuplicates().components(docs.limit(0)).count() == 0


def test_null_ids_stay_ungrouped_and_duplicate_ids_merge_components(spark):
    first_text = generate_text(60, 1)
    second_text = generate_text(60, 2)
    rows = [
        (1, first_text),
        (5, first_text),
        (5, first_text),
        (5, second_text),
        (9, second_text),
        (None, first_text),
    ]
    actual = NearDuplicates().components(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    )
    expected = [
        (1, 56, 1, True),
        *[(5, 56, 1, False)] * 3,
        (9, 56, 1, False),
        (None, 56, None, True),
    ]
    assert [tuple(row.values()) for row in collect_sorted_records(actual)] == expected
