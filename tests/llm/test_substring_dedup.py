import random
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from swaymeter.llm import queries
from swaymeter.llm.batches import random_constants
from swaymeter.llm.substring_dedup import Chunker, gear_hashes, remove_repeated_passages
from swaymeter.llm.text import WHITE_SPACE
from swaymeter.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    collect_sorted_records,
)
from tests.support import assert_tables_equal


def get_last_text_digests(*texts: str) -> list[int]:
    """Chunk the texts as one batch and return the chunk digests of the last text."""
    chunks = Chunker().chunks(pa.array(texts, pa.string()))
    return chunks["digest"][chunks["text"] == len(texts) - 1].tolist()


def test_gear_hashes_match_bytewise_rolling_hash():
    table = random_constants(256, 1).astype(np.uint16)
    data = generate_text(50, 0).encode()
    expected = [0]
    for byte in data:
        expected.append((2 * expected[-1] + int(table[byte])) % 2**16)
    assert gear_hashes(np.frombuffer(data, np.uint8), table).tolist() == expected[1:]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é漢😀\n", max_size=150), min_size=1, max_size=4))
def test_chunks_cover_each_text_independently_of_batch(texts):
    chunks = Chunker().chunks(pa.array(texts))
    rebuilt = [""] * len(texts)
    for text_index, start, size in zip(
        chunks["text"], chunks["start"], chunks["n_bytes"]
    ):
        rebuilt[text_index] += texts[text_index].encode()[start : start + size].decode()
    assert rebuilt == [text.lstrip(WHITE_SPACE) for text in texts]
    assert get_last_text_digests(*texts) == get_last_text_digests(texts[-1])


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(2000, 0)
    assert (
        len(
            set(get_last_text_digests(text))
            - set(get_last_text_digests(f"{text[:5000]}xyz{text[5000:]}"))
        )
        <= 3
    )


def test_removes_only_later_occurrences_of_long_passages(spark, without_broadcasts):
    passages = [generate_text(51, 1000 + n) for n in range(150)]
    occurrences = [*passages, *passages, *[passages[0]] * 300]
    texts = [
        f"é{generate_text(5 + n % 40, n)} {passage} {generate_text(30, 5000 + n)}"
        for n, passage in enumerate(occurrences)
    ]
    texts += [
        f"{generate_text(100, 9000 + n)} {generate_text(14, 7777)} {generate_text(20, 9500 + n)}"
        for n in range(50)
    ]
    for n, row in enumerate(
        collect_sorted_records(remove_repeated_passages(documents(spark, texts)))
    ):
        assert (row["n_shared_words"] > 0) == (n < len(occurrences))
        if len(passages) <= n < len(occurrences):
            (span,), data = row["removed_spans"], texts[n].encode()
            assert row["text"].encode() == data[: span["start"]] + data[span["end"] :]
            removed_words = data[span["start"] : span["end"]].decode().split()
            assert len(removed_words) == row["n_removed_words"]
            assert " ".join(removed_words[2:-2]) in occurrences[n]
        else:
            assert (row["text"], row["removed_spans"]) == (texts[n], [])


def test_detects_duplicates_within_document_and_in_text_without_spaces(spark):
    ideographs = "".join(
        chr(0x4E00 + n) for n in random.Random(0).sample(range(5000), 200)
    )
    texts = [
        f"{generate_text(200, 1)} {generate_text(30, 2)} {generate_text(200, 1)}",
        ideographs,
        f"序文{ideographs}",
    ]
    repetitive_doc, cjk_original, cjk_duplicate = collect_sorted_records(
        remove_repeated_passages(documents(spark, texts))
    )
    assert repetitive_doc["text"].startswith(
        f"{generate_text(200, 1)} {generate_text(30, 2)}"
    )
    assert cjk_original["text"] == ideographs
    assert (
        min(repetitive_doc["n_removed_words"], cjk_duplicate["n_removed_words"]) > 170
    )


def test_dedup_preserves_edge_case_rows_and_handles_empty_input(spark):
    docs = make_edge_case_documents(spark)
    assert_tables_equal(
        remove_repeated_passages(docs).drop(
            "n_shared_words", "n_removed_words", "removed_spans"
        ),
        docs,
    )
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_long_text_with_many_duplicates_is_cleaned_in_linear_time_with_downstream_filter(
    spark,
):
    passages = [generate_text(70, n) for n in range(3000)]
    docs = documents(
        spark,
        [
            " ".join(passages),
            " ".join(f"{passage} gap{n}" for n, passage in enumerate(passages)),
        ],
    )
    (row,) = collect_sorted_records(
        remove_repeated_passages(docs).where("n_removed_words > 0 AND text != ''")
    )
    assert len(row["removed_spans"]) == row["text"].count("gap") == len(passages)


def test_chunking_ignores_whitespace_differences():
    words = generate_text(300, 7).split()
    wrapped = "".join(
        word + ["\r\n", " ", " ", "\t", "  "][n % 5] for n, word in enumerate(words)
    )
    assert get_last_text_digests(f"\n {wrapped}") == get_last_text_digests(
        " ".join(words)
    )


def test_query_matches_sequential_chunk_deduplication(spark, study_tables):
    seen, expected = set(), []
    docs = collect_sorted_records(read_table(spark, study_tables, "documents"))
    for doc in docs:
        chunks, data, flagged_chunks = (
            Chunker().chunks(pa.array([doc["text"]])),
            doc["text"].encode(),
            [],
        )
        for start, size, n_words in zip(
            chunks["start"], chunks["n_bytes"], chunks["n_words"]
        ):
            words = tuple(data[start : start + size].split())
            flagged_chunks.append((words in seen, start, start + size, n_words))
            seen.add(words)
        for run in reversed(
            [
                list(run)
                for is_seen, run in groupby(flagged_chunks, lambda chunk: chunk[0])
                if is_seen
            ]
        ):
            if sum(chunk[3] for chunk in run) >= 20:
                data = data[: run[0][1]] + data[run[-1][2] :]
        expected.append(data.decode())
    cleaned = [
        row["text"]
        for row in collect_sorted_records(
            queries.documents_without_repeats(spark, study_tables)
        )
    ]
    assert cleaned == expected != [doc["text"] for doc in docs]
