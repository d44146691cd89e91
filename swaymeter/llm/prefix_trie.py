"""Build a trie of shared conversation prefixes and measure the savings from computing each prefix once.

Conversations are sorted by their turns and split into shards of bounded size, so a frequent prefix simply spans
several shards. Each shard is built into a double-array trie, and most nodes are fully aggregated locally. The
exceptions are the *upper* nodes: those on the shard's first and last path, which adjacent shards may share, and
those of conversations long enough to be split into depth bands. Spark merges the upper nodes across shards.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from swaymeter.functions.arrays import to_lists
from swaymeter.llm.batches import Runs, lengths_to_offsets, concat_ranges
from swaymeter.llm.double_array import DoubleArray, levels
from swaymeter.llm.joins import SideTable
from swaymeter.llm.text import null_to_empty, word_count
from swaymeter.operators.ordering import with_running_aggregate
from swaymeter.sources.scratch import materialize

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)
_ID_COLUMNS = ("n_words", "node", "parent")
_SHARD_NODE_SCHEMA = (
    ", ".join(f"{name} bigint" for name in (*NODE_COLUMNS, "n_words"))
    + ", node binary, parent binary, is_upper boolean, under_upper boolean, ends array<bigint>, spines array<bigint>"
)
_HASH_LANES = ("high", "low")


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie: ``nodes`` has one row per distinct prefix, and ``ends`` maps ``conv_id`` to its terminal ``node``.

    A node's members are the conversations that start with its prefix. Each row has a 128-bit ``node`` id, its
    ``parent`` id, and these columns:

    - ``conv_id``, the smallest member id, and ``depth``; together they identify the turn with the node's text
    - ``parent_conv_id``, null for the root, which is at depth 0 and has no text
    - ``n_convs``, ``n_children``, and ``n_words``, the word count of the prefix's last turn
    - subtree totals, including the node: ``n_leaves``, and ``saved_tokens``, the sum of ``(n_convs - 1) * n_words``
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        shard_turns: int = 1 << 16,
        band_turns: int = 256,
    ) -> "PrefixTrie":
        """Build the trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

        ``conv_ids`` may list additional conversations, which have no turns and end at the root. Turns are sorted
        ascending, nulls first. Tied rows, including duplicates, each count as a turn and are ordered by digest. A null
        role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Empty input produces no nodes.

        Texts of any length are read once, and only their digests are shuffled. A row holds at most ``band_turns``
        turns, and an in-memory trie at most ``shard_turns`` plus one row, regardless of skew or conversation length.
        """
        bands = _build_band_paths(turns, conv_ids, band_turns)
        ordered = bands.repartitionByRange("path", "conv_id").sortWithinPartitions(
            "path", "conv_id"
        )
        shard_nodes = materialize(
            ordered.mapInArrow(
                partial(_iter_shard_nodes, shard_turns), _SHARD_NODE_SCHEMA
            )
        )
        upper = SideTable(_merge_upper_nodes(shard_nodes.where("is_upper")))
        unresolved = upper.rows.unionByName(
            shard_nodes.where("under_upper AND NOT is_upper").select(upper.rows.columns)
        )
        parents = SideTable(
            upper.rows.selectExpr("node AS parent", "conv_id AS parent_conv_id")
        )
        resolved = parents.attach(
            unresolved, ["parent"], "left", salt=col("node")
        ).select(*NODE_COLUMNS, *_ID_COLUMNS)
        nodes = resolved.unionByName(
            shard_nodes.where("NOT under_upper AND NOT is_upper").select(
                resolved.columns
            )
        )
        return cls(nodes, shard_nodes.select(explode("ends").alias("conv_id"), "node"))

    def summary(self) -> DataFrame:
        """Return node statistics and ``ends_sha256``, the digest of the sorted, comma-joined ids ending at each node.

        SHA-256 is sequential, so a node's ids are serialised in chunks across tasks and then streamed into one hasher.
        """
        joined_ids = array_join(
            sort_array(collect_list("conv_id")).cast("array<string>"), ","
        )
        id_chunks = self.ends.groupBy(
            "node", shiftright("conv_id", 12).alias("run")
        ).agg(joined_ids.alias("ids"))
        ordered = id_chunks.repartition("node").sortWithinPartitions("node", "run")
        digests = ordered.mapInArrow(_digests, "node binary, digest string")
        digest = coalesce("digest", lit(sha256().hexdigest())).alias("ends_sha256")
        return self.nodes.join(digests, "node", "left").select(*NODE_COLUMNS, digest)


def _build_band_paths(
    turns: DataFrame, conv_ids: DataFrame | None, band_turns: int
) -> DataFrame:
    """Return one ``path`` per conversation band: the id of the band's parent node, then one symbol per turn.

    A symbol is a hash of a turn and its depth. A node's id is the XOR of the symbols on its path from the root.
    """
    digest = unhex(
        sha2(concat(sha2(null_to_empty("role"), 256), null_to_empty("text")), 256)
    ).alias("digest")
    conv_id, turn = (col(name).cast("bigint") for name in ("conv_id", "turn"))
    hashed = turns.dropna(subset="conv_id").select(
        conv_id, turn, digest, word_count("text").alias("n_words")
    )
    bucket = coalesce(shiftright("turn", 12), lit(-(2**63)))
    steps = with_running_aggregate(
        hashed,
        "depth",
        "sum",
        lit(1),
        keys=["conv_id"],
        order=["turn", "digest"],
        bucket=bucket,
    )
    symbol = [
        xxhash64(lit(lane), "depth", "digest").alias(lane) for lane in _HASH_LANES
    ]
    band_start = expr(f"(depth - 1) div {band_turns} * {band_turns}").alias("top")
    steps = steps.select(
        "conv_id", band_start, struct("depth", *symbol, "n_words").alias("step")
    )
    if conv_ids is not None:
        extra_convs = conv_ids.dropna(subset="conv_id").select(
            conv_id, lit(0).alias("top")
        )
        steps = steps.unionByName(extra_convs, allowMissingColumns=True)
    band_xor = [bit_xor(col("step")[lane]).alias(lane) for lane in _HASH_LANES]
    bands = materialize(
        steps.groupBy("conv_id", "top").agg(
            sort_array(collect_list("step")).alias("path"), *band_xor
        )
    )

    window = Window.partitionBy("conv_id").orderBy("top")
    prefix_xor = [
        bit_xor(lane)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias(lane)
        for lane in _HASH_LANES
    ]
    long_conv_bands = bands.where((col("top") > 0) | (F.size("path") == band_turns))
    links = long_conv_bands.select(
        "conv_id",
        "top",
        *prefix_xor,
        lead("top").over(window).isNotNull().alias("goes_on"),
    )
    parent_id = [zeroifnull(lane).alias(lane) for lane in _HASH_LANES]
    first_step = struct(
        col("top").alias("depth"), *parent_id, lit(0).cast("bigint").alias("n_words")
    )
    return (
        SideTable(links)
        .attach(bands.drop(*_HASH_LANES), ["conv_id", "top"], "left")
        .select(
            "conv_id",
            concat(array(first_step), "path").alias("path"),
            isnotnull("goes_on").alias("is_long"),
            coalesce("goes_on", lit(False)).alias("goes_on"),
        )
    )


def _iter_shard_nodes(
    shard_turns: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shard_ids = (
            lengths_to_offsets(batch["path"].value_lengths().to_numpy())[:-1]
            // shard_turns
        )
        shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1)).tolist()
        for start, end in zip(shard_starts, [*shard_starts[1:], len(batch)]):
            yield _build_trie_nodes(batch[start:end])


def _lanes_to_ids(lanes: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(16), len(lanes), [None, pa.py_buffer(lanes)]
    ).cast(pa.binary())


def _dense_codes(symbols: np.ndarray, lengths: np.ndarray) -> Runs:
    """Dictionary-encode the symbols in level order, which gives most siblings consecutive codes."""
    level_order = np.argsort(concat_ranges(0, lengths), kind="stable")
    codes = np.empty(len(symbols), np.int64)
    codes[level_order] = (
        _lanes_to_ids(symbols[level_order]).dictionary_encode().indices.to_numpy()
    )
    return Runs(codes, lengths)


def _build_trie_nodes(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Build trie nodes from sorted paths. Upper nodes count only their fully aggregated children and their subtrees.

    ``spines`` lists the conversations whose paths make a node an upper node.
    """
    steps = shard["path"].flatten()
    lengths = shard["path"].value_lengths().to_numpy()
    symbols = np.column_stack([steps.field(lane).to_numpy() for lane in _HASH_LANES])
    paths = _dense_codes(symbols, lengths)
    trie = DoubleArray(paths)
    visits, size = trie.walk(paths), len(trie.check)
    conv_ids = shard["conv_id"].to_numpy()
    is_spine, has_next_band = (np.array(shard[name]) for name in ("is_long", "goes_on"))
    is_spine[[0, -1]] = True
    step_conv_ids = np.repeat(conv_ids, lengths)
    on_spine = np.repeat(is_spine, lengths)

    n_convs = np.bincount(visits.values, minlength=size)
    min_conv_ids = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(min_conv_ids, visits.values, step_conv_ids)
    is_upper = np.bincount(visits.values[on_spine], minlength=size) > 0
    (depth, n_words), node_ids = np.zeros((2, size), np.int64), np.zeros(
        (size, 2), np.int64
    )
    depth[visits.values], n_words[visits.values] = (
        steps.field(name).to_numpy() for name in ("depth", "n_words")
    )
    states_by_level = []
    for _, indices in levels(paths):
        node_ids[visits.values[indices]] = (
            node_ids[trie.check[visits.values[indices]]] ^ symbols[indices]
        )
        states_by_level.append(np.unique(visits.values[indices]))
    n_children, n_leaves, saved_tokens = np.zeros((3, size), np.int64)
    for level_states in reversed(states_by_level):
        complete = level_states[~is_upper[level_states]]
        n_leaves[complete] += n_children[complete] == 0
        saved_tokens[complete] += (n_convs[complete] - 1) * n_words[complete]
        for total, increment in (
            (n_children, 1),
            (n_leaves, n_leaves[complete]),
            (saved_tokens, saved_tokens[complete]),
        ):
            np.add.at(total, trie.check[complete], increment)

    # The first step of a continuation band is only a placeholder for a node in the previous band.
    states = np.sort(
        np.concatenate(
            [states_by_level[0][depth[states_by_level[0]] == 0], *states_by_level[1:]]
        )
    )
    parents = trie.check[states]
    is_root = depth[states] == 0

    def group_by_state(member_states: np.ndarray, members: np.ndarray) -> pa.Array:
        by_state = Runs(
            members[np.argsort(member_states, kind="stable")],
            np.bincount(member_states, minlength=size),
        ).take(states)
        return to_lists(by_state.values, by_state.lengths)

    stats = (
        min_conv_ids,
        depth,
        min_conv_ids[trie.check],
        n_convs,
        n_children,
        n_leaves,
        saved_tokens,
        n_words,
    )
    return pa.record_batch(
        {
            name: values[states]
            for name, values in zip((*NODE_COLUMNS, "n_words"), stats, strict=True)
        }
        | {
            "node": _lanes_to_ids(node_ids[states]),
            "parent": _lanes_to_ids(node_ids).take(pa.array(parents, mask=is_root)),
            "is_upper": is_upper[states],
            "under_upper": is_upper[parents],
            "ends": group_by_state(
                visits.values[np.cumsum(lengths) - 1][~has_next_band],
                conv_ids[~has_next_band],
            ),
            "spines": group_by_state(visits.values[on_spine], step_conv_ids[on_spine]),
        }
    )


def _merge_upper_nodes(shares: DataFrame) -> DataFrame:
    """Merge the per-shard partial aggregates of the upper nodes and compute their subtree totals.

    Each node's contribution is assigned to one of its spines and accumulated along it towards the root. A node's
    total is then the sum over its spines, which counts every descendant exactly once.
    """
    merged = materialize(
        shares.groupBy("node", "parent", "depth", "n_words").agg(
            F.min("conv_id").alias("conv_id"),
            F.min(array_min("spines")).alias("spine"),
            *(
                F.sum(name).alias(name)
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")
            ),
        )
    )
    upper_child_counts = merged.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_upper")
    )
    n_children = col("n_children") + zeroifnull("n_upper")
    merged = merged.join(upper_child_counts, "node", "left").withColumn(
        "n_children", n_children
    )
    contributions = merged.selectExpr(
        "spine",
        "depth",
        "n_leaves + int(n_children = 0) AS own_leaves",
        "saved_tokens + (n_convs - 1) * n_words AS own_saving",
    )
    spine_nodes = shares.select("node", "depth", explode("spines").alias("spine")).join(
        contributions, ["spine", "depth"], "left"
    )
    bottom_up = {
        "keys": ["spine"],
        "order": [desc("depth")],
        "bucket": -shiftright("depth", 12),
    }
    spine_nodes = with_running_aggregate(
        materialize(spine_nodes),
        "n_leaves",
        "sum",
        zeroifnull("own_leaves"),
        **bottom_up,
    )
    spine_nodes = with_running_aggregate(
        spine_nodes, "saved_tokens", "sum", zeroifnull("own_saving"), **bottom_up
    )
    totals = spine_nodes.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("n_leaves", "saved_tokens"))
    )
    return merged.drop("spine", "n_upper", "n_leaves", "saved_tokens").join(
        totals, "node"
    )


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterable[tuple[bytes, str]]) -> str:
        hasher = sha256()
        for i, (_, ids) in enumerate(chunks):
            hasher.update((f",{ids}" if i else ids).encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    for records in batched(
        (
            {"node": node, "digest": hash_chunks(chunks)}
            for node, chunks in groupby(rows, itemgetter(0))
        ),
        4_096,
    ):
        yield pa.RecordBatch.from_pylist(records)
