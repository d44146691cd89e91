"""All conversations in these tests are synthetic."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from swaymeter.llm.batches import Runs
from swaymeter.llm.double_array import NOWHERE, DoubleArray
from swaymeter.llm.prefix_trie import PrefixTrie
from swaymeter.llm.text import WORD_PATTERN
from swaymeter.sources.tables import create_small_dataframe
from tests.support import collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PATHS = st.lists(
    st.lists(st.integers(0, 3) | st.integers(0, 200), max_size=6), max_size=40
)


def brute_force_prefixes(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    conv_ids_by_node = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in conv_ids_by_node if node)
    leaf_counts = Counter()
    subtree_words_saved = Counter()
    for node, conv_ids in conv_ids_by_node.items():
        words_saved = (
            (len(conv_ids) - 1) * len(re.findall(WORD_PATTERN, node[-1][1]))
            if node
            else 0
        )
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            subtree_words_saved[node[:depth]] += words_saved
    rows = Counter()
    for node, conv_ids in conv_ids_by_node.items():
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent = conv_ids_by_node[node[:-1]][0] if node else None
        digest = sha256(terminal_ids.encode()).hexdigest()
        rows[
            conv_ids[0],
            len(node),
            parent,
            len(conv_ids),
            child_counts[node],
            leaf_counts[node],
            subtree_words_saved[node],
            digest,
        ] += 1
    return rows


def make_runs(paths: list[list[int]]) -> Runs:
    return Runs(
        np.array([code for path in paths for code in path], int),
        np.array(list(map(len, paths)), int),
    )


@given(PATHS, PATHS)
def test_double_array_assigns_unique_states_to_stored_prefixes_only(
    stored_paths, query_paths
):
    stored_prefixes = {
        tuple(path[:end]) for path in stored_paths for end in range(1, len(path) + 1)
    }
    prefixes = [
        tuple(path[:end])
        for path in stored_paths + query_paths
        for end in range(1, len(path) + 1)
    ]
    prefix_states = set(
        zip(
            prefixes,
            DoubleArray(make_runs(stored_paths))
            .walk(make_runs(stored_paths + query_paths))
            .values.tolist(),
        )
    )
    assert all(
        (state != NOWHERE) == (prefix in stored_prefixes)
        for prefix, state in prefix_states
    )
    assert len(prefix_states) == len(set(prefixes))
    assert len({state for _, state in prefix_states} - {NOWHERE}) == len(
        stored_prefixes
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_turns": 40, "band_turns": 3}], ids=["whole", "cut"]
)
def test_trie_matches_brute_force_prefix_enumeration(spark, sizes, without_broadcasts):
    rng = random.Random(3)
    sample_turns = [
        (role, text) for role in ("user", "assistant") for text in ("hi", "two words")
    ]
    conversations = {
        37 * n - 900: rng.choices(sample_turns, k=rng.randrange(8)) for n in range(300)
    }
    # Make a third of the conversations identical, and add a few that share a long prefix.
    conversations |= {20_000 + 101 * n: sample_turns[:2] for n in range(150)}
    conversations |= {
        1: sample_turns * 70,
        2: sample_turns * 64,
        3: [*sample_turns * 66, sample_turns[1]],
    }
    rows = [
        (conv_id, 1_500 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    conv_ids = create_small_dataframe(spark, zip(conversations), "conv_id bigint")
    trie = PrefixTrie.build(
        create_small_dataframe(spark, rows, TURNS_SCHEMA).repartition(5),
        conv_ids,
        **sizes,
    )
    assert Counter(collect_sorted_rows(trie.summary())) == brute_force_prefixes(
        conversations
    )
    depths = trie.ends.join(trie.nodes.select("node", "depth"), "node").select(
        "conv_id", "depth"
    )
    assert collect_sorted_rows(depths) == sorted(
        (conv_id, len(turns)) for conv_id, turns in conversations.items()
    )


def test_trie_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "wörd 😀 " * 100_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, -7, "", ""),
        (2, 0, "user", long_text),
        (None, 0, "user", "x"),
    ]
    rows += [(3, 0, "a", "b")] * 2 + [(4, 0, "ab", ""), (5, 0, "user", long_text + "!")]
    turns = create_small_dataframe(spark, rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["depth", "digest", "node", "path"], lit(1))
    )
    expected = {
        1: [("", ""), ("user", long_text)],
        3: [("a", "b")] * 2,
        4: [("ab", "")],
        5: [("user", long_text + "!")],
    }
    assert Counter(
        collect_sorted_rows(PrefixTrie.build(turns).summary())
    ) == brute_force_prefixes(expected | {2: expected[1]})


def test_empty_input_produces_no_nodes(spark):
    assert (
        PrefixTrie.build(create_small_dataframe(spark, [], TURNS_SCHEMA))
        .summary()
        .count()
        == 0
    )
