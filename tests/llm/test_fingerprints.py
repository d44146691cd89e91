import random
import re
from collections import Counter
from math import log

import pytest
from pyspark.sql.functions import lit

from swaymeter.llm.fingerprints import DIGEST_CHARS, EMPTY_DIGEST, IMatch
from tests.llm.corpus import (
    collect_column,
    documents,
    make_edge_case_documents,
    collect_sorted_records,
)
from tests.support import assert_tables_equal

IMATCH = IMatch(min_idf=1.0, max_idf=4.5)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(0)
    return [
        " ".join(
            ["the", f"only{n}", *(f"term{rng.randrange(3000)}" for _ in range(150))]
        )
        for n in range(200)
    ]


@pytest.fixture(scope="module")
def lexicon(spark, texts):
    return IMATCH.lexicon(documents(spark, texts))


def test_first_digests_match_iff_terms_in_idf_range_match(spark, texts, lexicon):
    doc_freqs = Counter(term for text in texts for term in set(text.split()))
    lexicon_terms = {
        term for term, n in doc_freqs.items() if 1.0 <= log(len(texts) / n) <= 4.5
    }
    words = texts[0].split()
    input_texts = [
        *texts,
        ", ".join(reversed(words)).upper(),
        " ".join(words[2:] * 2) + " typo",
        " ".join(words[:100]),
    ]
    fingerprints = collect_column(
        IMATCH.with_fingerprints(documents(spark, input_texts), lexicon), "fingerprint"
    )
    term_sets = [
        frozenset(re.findall(r"\w+", text.lower())) & lexicon_terms
        for text in input_texts
    ]
    assert lexicon.count == len(lexicon_terms)
    assert (
        len(set(term_sets))
        == len({fingerprint[:DIGEST_CHARS] for fingerprint in fingerprints})
        == len(set(zip(term_sets, fingerprints)))
        == 201
    )


def test_similarity_decreases_as_more_terms_are_replaced(spark, texts, lexicon):
    def replace_last_terms(n: int, count: int) -> str:
        return " ".join(
            texts[n].split()[: 152 - count] + texts[n + 1].split()[152 - count :]
        )

    counts = [0, 2, 20, 75, 150]
    pairs = documents(
        spark,
        [texts[n] for _ in counts for n in range(30)],
        [replace_last_terms(n, k) for k in counts for n in range(30)],
    )
    fingerprints = IMATCH.with_fingerprints(
        pairs, lexicon, ours="text", theirs="source"
    )
    similarities = collect_column(
        fingerprints.withColumn("near", IMATCH.likeness("ours", "theirs")), "near"
    )
    means = [
        sum(similarities[start : start + 30]) / 30
        for start in range(0, len(similarities), 30)
    ]
    assert means == sorted(means, reverse=True)
    assert means[0] == 1
    assert means == pytest.approx(
        [(150 - count) / (150 + count) for count in counts], abs=0.15
    )


def test_similarity_equals_weighted_fraction_of_matching_digests(spark, texts, lexicon):
    truncated_texts = [
        " ".join(text.split()[: 8 * n]) for n, text in enumerate(texts[:20])
    ]
    pairs = documents(spark, [*texts[:20], None], [*truncated_texts, ""])
    fingerprints = IMATCH.with_fingerprints(
        pairs, lexicon, ours="text", theirs="source"
    )
    weights = [
        IMATCH.least_share ** (-n / (IMATCH.n_lexicons - 1))
        for n in range(IMATCH.n_lexicons)
    ]
    for row in collect_sorted_records(
        fingerprints.withColumn("near", IMATCH.likeness("ours", "theirs"))
    ):
        digests = zip(
            weights,
            *(re.findall("." * DIGEST_CHARS, row[side]) for side in ("ours", "theirs")),
            strict=True,
        )
        comparisons = [
            (weight, left == right)
            for weight, left, right in digests
            if {left, right} != {EMPTY_DIGEST}
        ]
        matched_weight = sum(weight for weight, is_equal in comparisons if is_equal)
        total_weight = sum(weight for weight, _ in comparisons)
        assert row["near"] == pytest.approx(
            matched_weight / total_weight if comparisons else 1
        )


def test_joined_and_broadcast_lexicons_give_same_fingerprints_including_edge_cases(
    spark, texts, without_broadcasts
):
    docs = make_edge_case_documents(spark).unionByName(
        documents(spark, texts), allowMissingColumns=True
    )
    docs = docs.withColumn("fingerprint", lit(0))
    lexicon = IMATCH.lexicon(docs)
    broadcast_result = IMATCH.with_fingerprints(docs, lexicon)
    assert_tables_equal(
        IMatch(1.0, 4.5, broadcast_terms=0).with_fingerprints(docs, lexicon),
        broadcast_result,
    )
    fingerprints = {
        row["text"]: row["fingerprint"]
        for row in collect_sorted_records(broadcast_result)
    }
    assert (
        fingerprints[None] == fingerprints[""] == "0" * DIGEST_CHARS * IMATCH.n_lexicons
    )
    assert len({fingerprints[""], fingerprints["one"], fingerprints["x" * 70_000]}) == 3


def test_empty_input_produces_no_fingerprints(spark):
    docs = make_edge_case_documents(spark).limit(0)
    assert IMATCH.with_fingerprints(docs, IMATCH.lexicon(docs)).count() == 0
