"""Cluster similar members within groups, without enumerating all pairs or loading a large group into one task.

Tasks process tiles, which are bounded subsets of one group. A task traverses the tile's similarity graph, comparing
each member only with unvisited ones, and emits at most one edge per member. Most groups fit in one tile. Larger
groups take two passes:

1. The group is split into blocks, and a few anchor members are replicated to every block. This connects a large
   cluster of duplicates at linear cost.
2. Unmatched members (the `stray` column), those outside the group's largest component, are compared with each other
   and with that component, block by block. No connection is missed, and only pairs not yet known to be connected are
   compared. If many members are unmatched, an exact filter first prunes those that cannot have another edge.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, greatest, length, lit

from genosieve.llm.frames import materialize_and_free_shuffle
from genosieve.llm.minhash import Matcher
from genosieve.operators.graphs import connected_components
from genosieve.operators.joins import skew_join
from genosieve.storage.working import reduce_output_partitions

BLOCK_MEMBERS = 1024
BLOCK_BYTES = 4 << 20
# Approximate number of members replicated to every block of a split group.
ANCHORS = 16
# Groups with more blocks of unmatched members than this are pruned before their blocks are compared pairwise.
FEW_BLOCKS = 4
EDGES_PER_BATCH = 10_000

MatcherFactory = Callable[[Sequence[bytes]], Matcher]
# Takes labelled members and a working directory, and returns the members that may connect two labels.
# One member of each candidate pair has `leads` set.
CandidatePruner = Callable[[DataFrame, str], DataFrame]


def find_components_within_groups(
    members: DataFrame,
    matcher: MatcherFactory,
    work_dir: str,
    members_per_block: int = BLOCK_MEMBERS,
    known_edges: DataFrame | None = None,
    thin_out: CandidatePruner | None = None,
) -> DataFrame:
    """Return each `node` that has an edge with its connected `component`, identified by its smallest node ID.

    `members` has `group`, `node` and a binary `payload`. Two nodes are connected if they share a group and `matcher`
    matches their payloads, or if the pair is in `known_edges`. The result and all intermediate tables are stored in
    `work_dir`.
    """

    def checkpoint(df: DataFrame) -> DataFrame:
        return materialize_and_free_shuffle(reduce_output_partitions(df), work_dir)

    block_fraction = greatest(
        lit(1 / members_per_block), length("payload") / BLOCK_BYTES
    )
    members = materialize_and_free_shuffle(
        members.select("group", "node", "payload", block_fraction.alias("room")),
        work_dir,
    )
    group_sizes = members.groupBy("group").agg(
        count("*").alias("size"), ceil(F.sum("room")).alias("blocks")
    )
    split_groups = checkpoint(group_sizes.filter("blocks > 1"))
    edges = _compute_tile_edges(_build_block_tiles(members, split_groups), matcher)
    components = checkpoint(
        connected_components(
            checkpoint(edges if known_edges is None else edges.union(known_edges)),
            work_dir,
        )
    )
    if split_groups.isEmpty():
        return components

    split_group_members = skew_join(members, split_groups.select("group"), ["group"])
    labelled = skew_join(split_group_members, components, ["node"], "left").selectExpr(
        *members.columns, "coalesce(component, node) AS label"
    )
    missed_edges = checkpoint(
        _compute_tile_edges(
            _build_unmatched_tiles(labelled, thin_out, work_dir), matcher
        )
    )
    if missed_edges.isEmpty():
        return components
    return checkpoint(
        connected_components(
            components.toDF("source", "target").union(missed_edges), work_dir
        )
    )


def _build_block_tiles(members: DataFrame, split_groups: DataFrame) -> DataFrame:
    is_anchor = f"pmod(xxhash64(node, group, 1), size) < least({ANCHORS}, ceil(size / blocks / 4))"
    tile_ids = f"if({is_anchor}, sequence(0, blocks - 1), array(pmod(xxhash64(node), coalesce(blocks, 1))))"
    members_with_sizes = skew_join(members, split_groups, ["group"], "left")
    return members_with_sizes.selectExpr(
        "group", f"explode({tile_ids}) AS tile", "node AS label", "payload"
    )


def _build_unmatched_tiles(
    labelled: DataFrame, thin_out: CandidatePruner | None, work_dir: str
) -> DataFrame:
    component_sizes = labelled.groupBy("group", "label").agg(
        F.sum("room").alias("room")
    )
    group_stats = component_sizes.groupBy("group").agg(
        expr("max_by(label, struct(room, label)) AS core"),
        expr("sum(room) AS all_room"),
        expr("sum(room) - max(room) AS stray_room"),
    )
    pending_groups = materialize_and_free_shuffle(
        reduce_output_partitions(group_stats.filter("stray_room > 0")), work_dir
    )
    flagged = skew_join(labelled, pending_groups, ["group"]).withColumn(
        "stray", expr("label != core")
    )
    needs_pruning = col("stray_room") > FEW_BLOCKS
    if thin_out is None or pending_groups.filter(needs_pruning).isEmpty():
        return _build_block_pairs(flagged)

    to_prune = materialize_and_free_shuffle(
        flagged.filter(needs_pruning).drop("all_room", "stray_room"), work_dir
    )
    candidates = materialize_and_free_shuffle(
        skew_join(to_prune, thin_out(to_prune, work_dir), ["group", "node"]), work_dir
    )
    # Every missing edge has a `stray` endpoint and a `leads` endpoint, so compare the smaller set with all candidates.
    candidate_stats = candidates.groupBy("group").agg(
        expr("sum(room) AS all_room"),
        expr("least(sum(room * int(stray)), sum(room * int(leads))) AS stray_room"),
        expr("sum(room * int(leads)) < sum(room * int(stray)) AS by_leaders"),
    )
    pruned = skew_join(
        candidates,
        materialize_and_free_shuffle(
            reduce_output_partitions(candidate_stats.filter("stray_room > 0")), work_dir
        ),
        ["group"],
    )
    flagged_candidates = pruned.withColumn(
        "stray", expr("if(by_leaders, leads, stray)")
    )
    return _build_block_pairs(flagged.filter(~needs_pruning)).union(
        _build_block_pairs(flagged_candidates)
    )


def _build_block_pairs(flagged: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks where at least one holds `stray` members. Those blocks are numbered first."""
    node_hash = "xxhash64(node)"
    block_assignments = flagged.selectExpr(
        "*",
        "ceil(stray_room) AS strays",
        "strays + greatest(ceil(all_room - stray_room), 1) AS blocks",
        f"if(stray, pmod({node_hash}, strays), strays + pmod({node_hash}, blocks - strays)) AS block",
    )
    paired = block_assignments.selectExpr(
        "*", "explode(sequence(0, if(stray, blocks, strays) - 1)) AS other"
    )
    tile_id = "least(block, other) * blocks + greatest(block, other)"
    return paired.filter("other != block").selectExpr(
        "group", f"{tile_id} AS tile", "label", "payload"
    )


def _compute_tile_edges(tiles: DataFrame, matcher: MatcherFactory) -> DataFrame:
    sorted_tiles = tiles.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "label"
    )
    return sorted_tiles.mapInArrow(
        partial(_compute_sorted_tile_edges, matcher=matcher), "source long, target long"
    )


def _compute_sorted_tile_edges(
    batches: Iterator[pa.RecordBatch], matcher: MatcherFactory
) -> Iterator[pa.RecordBatch]:
    def iter_edges() -> Iterator[tuple[int, int]]:
        rows = (
            row
            for batch in batches
            for row in zip(*(c.to_numpy(zero_copy_only=False) for c in batch.columns))
        )
        for _, tile in groupby(rows, itemgetter(0, 1)):
            _, _, labels, payloads = zip(*tile)
            yield from iter_spanning_edges(np.array(labels), matcher(payloads))

    edges = iter_edges()
    while edge_batch := list(islice(edges, EDGES_PER_BATCH)):
        sources, targets = np.array(edge_batch, np.int64).T
        yield pa.record_batch({"source": sources, "target": targets})


def iter_spanning_edges(
    labels: np.ndarray, matches: Matcher
) -> Iterator[tuple[int, int]]:
    """Yield edges from each component's first label to its other labels. Members sharing a label are already connected."""
    unvisited = np.arange(len(labels))
    while len(unvisited):
        root = labels[unvisited[0]]
        is_reached = labels[unvisited] == root
        frontier = unvisited[is_reached].tolist()
        unvisited = unvisited[~is_reached]
        while frontier and len(unvisited):
            matched_labels = labels[unvisited[matches(frontier.pop(), unvisited)]]
            if len(matched_labels):
                yield from ((root, label) for label in set(matched_labels.tolist()))
                is_reached = np.isin(labels[unvisited], matched_labels)
                frontier.extend(unvisited[is_reached].tolist())
                unvisited = unvisited[~is_reached]
