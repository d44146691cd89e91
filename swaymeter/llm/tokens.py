"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import zlib
from itertools import batched, chain, islice
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from swaymeter.llm.batches import Runs, run_sums

# Encoder batch size and word cache limit. When the cache exceeds the limit, its newer half is evicted.
ENCODE_BATCH_BYTES = 1 << 21
REMEMBERED_WORDS = 650_000
_WORDS_PER_CALL = 256

# A simple word consists of these letters, optionally followed by one of these punctuation marks.
_LETTERS = "".join(letter for letter in map(chr, range(0x100)) if letter.isalpha())
_PUNCTUATION = ".,;:!?"
# If per-word and whole-text encoding agree on this text, they are assumed to agree on all texts.
_PROBE_TEXT = f" It's  a\ttest,\r\n\nof 12 New York\vwords \f. {_LETTERS} {'. '.join(_LETTERS)} a{' a'.join(_PUNCTUATION)}"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Wraps a tokenizer and its end-of-document id. The tokenizer is loaded on the driver and broadcast.

    If the tokenizer treats whitespace purely as a word separator, each Python worker encodes a word once and
    caches the result. This produces the same ids many times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.dtype = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self._spelling = {
            ord(letter): _pre_tokenize_letter(letter, tokenizer)
            for letter in _LETTERS + _PUNCTUATION
        }
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    f"a{token.content}"
                    for token in tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        per_word_ids = self._word_ids(tokenizer, pa.array(probe.split()))
        self.reads_by_word = np.array_equal(
            per_word_ids.values, self._text_ids(tokenizer, pa.array([probe])).values
        )
        # Workers reuse broadcast values across tasks, so the word cache persists too.
        self._worker = spark.sparkContext.broadcast(
            SimpleNamespace(tokenizer=tokenizer, memory=None)
        )

    def encode(self, texts: pa.Array) -> Runs:
        """Encode each text without adding special tokens, then append the end id. Null is treated as empty."""
        texts = texts.fill_null("")
        state = self._worker.value
        ids = (
            self._ids_by_word(state, texts)
            if self.reads_by_word
            else self._text_ids(state.tokenizer, texts)
        )
        return Runs(
            np.insert(ids.values, np.cumsum(ids.lengths), self.end_id), ids.lengths + 1
        )

    def _as_runs(self, ids: list[list[int]]) -> Runs:
        return Runs(
            np.fromiter(chain.from_iterable(ids), self.dtype),
            np.fromiter(map(len, ids), np.int64),
        )

    def _text_ids(self, tokenizer: Tokenizer, texts: pa.Array) -> Runs:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return self._as_runs([encoding.ids for encoding in encodings])

    def _word_ids(self, tokenizer: Tokenizer, words: pa.Array) -> Runs:
        """Encode each word, using a character translation table as a fast path for simple words.

        The table replaces normalization and pre-tokenization, which cost more than the model itself.
        """
        is_simple = pc.match_substring_regex(
            words, f"^[{_LETTERS}]+[{_PUNCTUATION}]?$"
        ).to_numpy(zero_copy_only=False)
        tokenize = tokenizer.model.tokenize
        normalized = (
            word.translate(self._spelling).split()
            for word in _as_strings(words.filter(is_simple))
        )
        parts = [
            self._as_runs(
                [
                    [token.id for piece in pieces for token in tokenize(piece)]
                    for pieces in normalized
                ]
            )
        ]
        for batch in batched(_as_strings(words.filter(~is_simple)), _WORDS_PER_CALL):
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            parts.append(Runs(np.array(encoding.ids, self.dtype), lengths))
        return Runs.joined(parts).take(
            np.argsort(np.argsort(~is_simple, kind="stable"))
        )

    def _ids_by_word(self, state: SimpleNamespace, texts: pa.Array) -> Runs:
        # Detach the cache while updating it, so a failed task cannot leave it partially updated.
        (word_index, cached_ids), state.memory = (
            state.memory or ({}, self._as_runs([])),
            None,
        )
        if len(word_index) > REMEMBERED_WORDS:
            word_index = dict(islice(word_index.items(), REMEMBERED_WORDS // 2))
            cached_ids = cached_ids.take(np.arange(len(word_index)))
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        entries = np.array(
            [
                word_index.setdefault(word, len(word_index))
                for word in _as_strings(dict_array.dictionary)
            ],
            int,
        )
        new_words = dict_array.dictionary.filter(entries >= len(cached_ids.lengths))
        cached_ids = Runs.joined(
            [cached_ids, self._word_ids(state.tokenizer, new_words)]
        )
        state.memory = word_index, cached_ids
        ids = cached_ids.take(entries).take(dict_array.indices.to_numpy())
        return Runs(ids.values, run_sums(ids.lengths, words.value_lengths().to_numpy()))


def _as_strings(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


def _pre_tokenize_letter(letter: str, tokenizer: Tokenizer) -> str:
    """Normalize and pre-tokenize a letter as if it followed another letter, marking any split with a space."""
    text = (
        tokenizer.normalizer.normalize_str(f"a{letter}")
        if tokenizer.normalizer is not None
        else f"a{letter}"
    )
    pieces = (
        tokenizer.pre_tokenizer.pre_tokenize_str(text)
        if tokenizer.pre_tokenizer is not None
        else [(text, None)]
    )
    return " ".join(piece for piece, _ in pieces)[1:]


def ids_crc32(ids: Column | str, dtype: np.dtype) -> Column:
    """Compute the CRC-32 of ids stored as ``dtype``, always converting them to little-endian 32-bit integers first."""

    @arrow_udf("bigint")
    def checksums(packed_ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                zlib.crc32(np.frombuffer(blob.as_buffer(), dtype).astype("<u4"))
                for blob in packed_ids
            ],
            pa.int64(),
        )

    return checksums(ids)
