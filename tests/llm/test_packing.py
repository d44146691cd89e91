import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from swaymeter.llm import queries, tokens
from swaymeter.llm.packing import SequencePacker, Piece, explode_pieces, pack, pad_ids
from swaymeter.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_records,
)

FRAGMENTS = [
    "a",
    "Z",
    "é",
    "é",
    "Σ",
    "İ",
    "'s",
    "'",
    "7",
    ".",
    " ",
    "\n",
    "\x1c",
    "\x85",
    " ",
    "<|endoftext|>",
]


def make_pieces(lengths: list[int]) -> list[Piece]:
    return [
        Piece(n, n, 0, length, np.zeros(length, np.uint16))
        for n, length in enumerate(lengths)
    ]


def unpack_pieces(pieces: list[dict], max_length: int) -> tuple[Counter, list[int]]:
    """Reassemble documents from packed pieces and return them with the sorted sequence lengths."""
    sequence_lengths = Counter()
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = ids_by_doc[piece["doc_id"], piece["row_key"], piece["doc_tokens"]]
        assert piece["start"] == len(token_ids)
        token_ids += np.frombuffer(piece["ids"], "<u2").tolist()
    assert max(sequence_lengths.values()) <= max_length
    assert all(
        len(token_ids) == n_tokens for (_, _, n_tokens), token_ids in ids_by_doc.items()
    )
    return Counter(
        (doc_id, tuple(token_ids)) for (doc_id, _, _), token_ids in ids_by_doc.items()
    ), sorted(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, plain_ids, texts):
    assert encoder.reads_by_word
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string())).each()
    ] == list(map(plain_ids, texts))


def test_word_cache_eviction_preserves_token_ids(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 30)
    for seed in range(5):
        assert encoder.encode(
            pa.array([generate_text(25, seed)])
        ).values.tolist() == plain_ids(generate_text(25, seed))


def test_whitespace_preserving_tokenizer_encodes_whole_texts(spark):
    path = tokens.get_tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces\nand a line"
    assert tokens.Encoder(spark, path, 7).encode(pa.array([text])).values.tolist() == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        7,
    ]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    windows = SequencePacker(length=10, open_windows=2, max_padding=1).fill(
        make_pieces([5, 7, 2, 6, 4, 23])
    )
    assert [
        (is_open, [len(piece.ids) for piece in window]) for is_open, window in windows
    ] == [
        (False, [7, 2]),
        (False, [10]),
        (False, [10]),
        (True, [5, 3]),
        (True, [6, 4]),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 19), max_size=60), st.integers(1, 5))
def test_placement_matches_brute_force_best_fit(lengths, n_open):
    def count_tokens(window: list[int]) -> int:
        return sum(lengths[doc_id] for doc_id in window)

    windows, emitted = [[] for _ in range(n_open)], []
    for doc_id, length in enumerate(lengths):
        if all(count_tokens(window) + length > 20 for window in windows):
            fullest = max(windows, key=count_tokens)
            emitted.append(fullest.copy())
            fullest.clear()
        max(
            (window for window in windows if count_tokens(window) + length <= 20),
            key=count_tokens,
        ).append(doc_id)
    actual = SequencePacker(length=20, open_windows=n_open, max_padding=1).fill(
        make_pieces(lengths)
    )
    assert [
        [piece.doc_id for piece in window] for _, window in actual
    ] == emitted + list(filter(None, windows))


def test_merge_splits_documents_to_avoid_excess_padding():
    windows = [
        window
        for _, window in SequencePacker(length=100, open_windows=4).merge(
            make_pieces([51] * 100)
        )
    ]
    assert len(windows) <= 52


def test_partial_sequences_are_merged_across_partitions_in_rounds(
    spark, encoder, plain_ids
):
    texts = [generate_text(1 + n % 30, n) for n in range(200)]
    sequences = pack(
        documents(spark, texts).repartition(8),
        encoder,
        SequencePacker(128, 2, 0.05, merge_fan_in=2),
    )
    actual, lengths = unpack_pieces(
        collect_sorted_records(explode_pieces(sequences, encoder.dtype)), 128
    )
    assert actual == Counter(
        (n, tuple(plain_ids(text))) for n, text in enumerate(texts)
    )
    assert lengths[1] >= 0.95 * 128
    for row in collect_sorted_records(
        sequences.withColumn("full", pad_ids("ids", encoder.dtype, 128, pad_id=9)),
        "sequence_id",
    ):
        assert row["full"] == row["ids"] + b"\x09\x00" * (128 - row["n_tokens"])


def test_packs_all_edge_case_rows_and_handles_empty_input(spark, encoder, plain_ids):
    actual, _ = unpack_pieces(
        collect_sorted_records(
            queries.pack_for_training(make_edge_case_documents(spark))
        ),
        4096,
    )
    assert actual == Counter(
        (doc_id, tuple(plain_ids(text))) for doc_id, text, _ in make_edge_case_rows()
    )
    assert pack(make_edge_case_documents(spark).limit(0), encoder).count() == 0


def test_query_packs_all_tokens_with_bounded_padding(spark, study_tables, plain_ids):
    ids_by_doc = {
        row["doc_id"]: plain_ids(row["text"])
        for row in collect_sorted_records(read_table(spark, study_tables, "documents"))
    }
    pieces = collect_sorted_records(queries.packed_pieces(spark, study_tables))
    for piece in pieces:
        expected_ids = ids_by_doc[piece["doc_id"]][
            piece["start"] : piece["start"] + piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4"))
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert (
        len({piece["sequence_id"] for piece in pieces})
        <= 1.01 * total_tokens / 4096 + 1
    )
