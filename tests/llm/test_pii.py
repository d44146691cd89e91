"""All names, numbers, addresses and credentials in these tests are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import lit

from swaymeter.llm import queries
from swaymeter.llm.pii import PiiDetector, summarise_pii_spans
from swaymeter.llm.pii_model import estimate_reliabilities
from swaymeter.sources.tables import read_table
from tests.llm.corpus import (
    collect_column,
    documents,
    make_edge_case_documents,
    generate_text,
    get_formatted_plan,
    collect_sorted_records,
)
from tests.support import collect_sorted_rows


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.sub("[^0-9]", "", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_redact(text: str | None) -> tuple:
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, validator)) in enumerate(
            REFERENCE_PII_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if validator(match[0])
    ]
    counts = Counter(rule_index for _, rule_index, _ in spans)
    serialized_spans = ",".join(span for *_, span in sorted(spans))
    return (
        *(counts[rule_index] for rule_index in range(4)),
        sha256(serialized_spans.encode()).hexdigest(),
    )


def test_rule_based_spans_match_reference_regexes_on_random_texts(spark):
    rng = random.Random(5)
    fragments = [
        "a@b.c",
        "_x@y.z",
        "@",
        ".",
        "-",
        " ",
        "+",
        "+1 (243) 555-5526",
        "4111 1111 1111 1111",
        "1.2.3.4",
        "0",
    ]
    fragments += ["255", "256", "000255.", "😀", "é\n", "4111111111111111", "%"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3_000)]
    actual = collect_sorted_rows(
        summarise_pii_spans(PiiDetector().find(documents(spark, texts))).drop("spans")
    )
    assert actual == [
        (doc_id, *brute_force_redact(text)) for doc_id, text in enumerate(texts)
    ]


def test_query_keeps_all_rule_based_spans_and_ignores_plain_prose(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result = queries.pii_spans(spark, data_dir)
    docs = collect_sorted_records(read_table(spark, data_dir, "documents"))
    assert not re.search("Python|Arrow|Exchange", get_formatted_plan(result))
    for (doc_id, *rule_summary, spans), doc in zip(
        collect_sorted_rows(result), docs, strict=True
    ):
        assert (doc_id, *rule_summary) == (
            doc["doc_id"],
            *brute_force_redact(doc["text"]),
        )
        assert spans.count(":") >= 2 * sum(rule_summary[:4])
        assert re.search("[0-9@]", doc["text"]) or not spans


def test_ambiguous_spans_are_redacted_only_when_labelers_agree(spark):
    expected_redactions = {
        "Dear Susan Miller, thank you.": "Dear [name], thank you.",
        "😀 Call me on (415) 555-0134 ext 2": "😀 Call me on [phone] ext 2",
        "Call +1 (415) 555-0134 now": "Call [phone] now",
        "My SSN is 219-09-9999.": "My SSN is [national_id].",
        "IBAN DE89 3704 0044 0532 0130 00 please": "IBAN [iban] please",
        "who lives at 12 Elm Street, was born on 3/4/1975": "who lives at [address], was born on [birth_date]",
        "write to pat [at] example [dot] org or pat@example.org": "write to [email] or [email]",
        f'token = "{"0a1b" * 10}"': 'token = "[secret]"',
    }
    non_pii_texts = [
        "The General Public License",
        "Order 219-09-9999 left on 2024-01-05.",
        f"commit {'0a1b' * 10}",
    ]
    non_pii_texts += [
        "Quantum Mechanics is hard",
        "card 4111 1111 1111 1112",
        "Chapter 12 Final Remarks",
    ]
    redacted = PiiDetector().redact(
        documents(spark, [*expected_redactions, *non_pii_texts])
    )
    assert collect_column(redacted, "text") == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_classifier_detects_name_when_all_labelers_abstain(spark):
    training_texts = [
        f"{generate_text(3, n)} Dr. Zorblat Quenby said {generate_text(3, n)}"
        for n in range(40)
    ]
    training_texts += [
        f"{generate_text(3, n)} name {generate_text(1, n)} Zorblat Quenby {generate_text(1, -n)} wrote"
        for n in range(200)
    ]
    training_texts += [
        f"{generate_text(2, n)} {generate_text(2, n + 999).title()} {generate_text(2, -n)}"
        for n in range(600)
    ]
    detector = PiiDetector()
    eval_docs = documents(
        spark, ["then Zorblat Quenby left", "then Blorzat Yuneq left"]
    )
    assert collect_column(detector.find(eval_docs), "spans") == [[], []]
    seen_name_spans, unseen_name_spans = collect_column(
        detector.find(
            eval_docs, classifier=detector.fit(documents(spark, training_texts))
        ),
        "spans",
    )
    assert (
        [(span["kind"], span["start"], span["end"]) for span in seen_name_spans],
        unseen_name_spans,
    ) == ([("name", 5, 19)], [])


def test_labeler_reliabilities_are_recovered_from_agreement_alone():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.92, 0.85, 0.8, 0.7, 0.6, 0.9])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 6)) < true_reliabilities, labels, -labels) * (
        rng.random((50_000, 6)) < 0.6
    )
    estimated = estimate_reliabilities(
        Counter((4, tuple(row)) for row in votes.tolist())
    )
    assert estimated[4] == pytest.approx(true_reliabilities, abs=0.015)
    assert estimated[3] == pytest.approx([0.9] * 6)


def test_long_repetitive_inputs_are_scanned_in_linear_time(spark):
    texts = [
        "x" * 500_000 + " a@b.c",
        "1" * 500_000,
        "1 " * 200_000,
        "a@" + "b." * 100_000,
        "é a@b.co " * 20_000,
    ]
    counts = collect_sorted_rows(
        summarise_pii_spans(PiiDetector().find(documents(spark, texts))).select(
            "doc_id", "n_email", "n_card"
        )
    )
    assert counts == [(0, 1, 0), (1, 0, 0), (2, 0, 0), (3, 1, 0), (4, 20_000, 0)]


def test_detector_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark).withColumns(
        {"spans": lit(1), "candidates": lit(2)}
    )
    assert collect_sorted_rows(PiiDetector().redact(docs)) == collect_sorted_rows(docs)
    result = PiiDetector().find(docs, carry=["doc_id", "spans", "row"])
    assert result.columns == ["doc_id", "row", "spans"]
    assert collect_column(result, "spans") == [[]] * docs.count()
    assert summarise_pii_spans(PiiDetector().find(docs.limit(0))).count() == 0
