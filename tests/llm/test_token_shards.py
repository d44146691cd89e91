import zlib
from collections import Counter

import numpy as np
import pytest

from swaymeter.llm import queries
from swaymeter.llm.token_shards import ID_TYPE, TokenShards
from swaymeter.llm.wavelet import WaveletMatrix
from swaymeter.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_records,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("size", "n_ids"),
    [(1, 1), (700, 1), (512, 2), (1024, 5), (3000, 300), (200_000, 100_000)],
)
def test_wavelet_access_rank_and_select_match_numpy(size, n_ids):
    ids = 3 * np.random.default_rng(size).integers(1, n_ids + 1, size, dtype=np.uint32)
    matrix = WaveletMatrix.of(ids)
    query_ids = np.array([0, 1, *ids[:5], ids.max() + 1])
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for end in (0, size // 2, size):
        assert matrix.count(query_ids, end).tolist() == [
            np.count_nonzero(ids[:end] == token) for token in query_ids
        ]
    for token in ids[:5]:
        positions = np.flatnonzero(ids == token)
        assert (
            matrix.select(token, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


def test_token_lookups_span_multiple_shard_files(
    spark, encoder, plain_ids, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [generate_text(40, n) for n in range(60)]
    TokenShards.write(
        documents(spark, texts), encoder, str(tmp_path / "shards"), shard_tokens=500
    )
    shards = TokenShards(spark, str(tmp_path / "shards"))
    token_rows = [
        (token, n, offset)
        for n, text in enumerate(texts)
        for offset, token in enumerate(plain_ids(text))
    ]
    common_token = plain_ids("the")[0]
    last_pos = len(token_rows) - 1
    assert len(list(tmp_path.glob("shards/*.zstd.parquet"))) > 8
    assert collect_sorted_rows(
        shards.tokens_at([-1, 0, 777, last_pos, last_pos + 1])
    ) == [(pos, token_rows[pos][0]) for pos in (0, 777, last_pos)]
    assert dict(collect_sorted_rows(shards.count_tokens())) == Counter(
        token for token, _, _ in token_rows
    )
    assert collect_sorted_rows(shards.count_tokens([2, 49_407])) == [(2, 60)]
    assert collect_sorted_rows(shards.occurrences(common_token)) == [
        (pos, *rest)
        for pos, (token, *rest) in enumerate(token_rows)
        if token == common_token
    ]


def test_edge_case_rows_round_trip_in_order_and_empty_input_has_no_tokens(
    spark, encoder, plain_ids, tmp_path
):
    rows = collect_sorted_records(
        TokenShards.write(
            make_edge_case_documents(spark), encoder, str(tmp_path / "odd")
        ).documents(),
        "start",
    )
    actual = [
        (row["doc_id"], tuple(np.frombuffer(row["ids"], ID_TYPE).tolist()))
        for row in rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, tuple(plain_ids(text))) for doc_id, text, _ in make_edge_case_rows()
    )
    assert [doc_id for doc_id, _ in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in actual[2:]),
    ]
    empty_shards = TokenShards.write(
        make_edge_case_documents(spark).limit(0), encoder, str(tmp_path / "empty")
    )
    assert (
        empty_shards.n_tokens
        == empty_shards.documents().count()
        == empty_shards.tokens_at([0]).count()
        == 0
    )


def test_token_shard_index_matches_tokenizer_output(spark, study_tables, plain_ids):
    expected, start = [], 0
    for row in collect_sorted_records(read_table(spark, study_tables, "documents")):
        ids = plain_ids(row["text"])
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert (
        collect_sorted_rows(queries.token_shard_index(spark, study_tables)) == expected
    )
