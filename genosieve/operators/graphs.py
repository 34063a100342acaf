"""Graph algorithms implemented as iterative joins. The number of iterations is logarithmic in the graph size."""

from collections.abc import Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from genosieve.operators.joins import skew_join
from genosieve.storage.working import checkpoint, reduce_output_partitions, materialize

# Once the contracted graph has at most this many edges, a single union-find task replaces the remaining iterations.
MAX_REMAINING_EDGES = 100_000


def connected_components(
    edges: DataFrame,
    working_dir: str | None = None,
    max_remaining_edges: int = MAX_REMAINING_EDGES,
) -> DataFrame:
    """Label each `node` of the undirected edges (`source`, `target`) with the minimum node ID in its `component`.

    Each iteration assigns every node to the neighbour with the lowest hash, then contracts these groups into a new
    graph (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Reseeding the hash in each
    iteration shrinks even a long chain by a constant factor. The first iteration compares node IDs instead, which
    immediately resolves components whose nodes are all adjacent to their minimum node.

    `edges` is read twice, so materialize it first if it is expensive. Intermediate tables go to `working_dir`.
    """
    labels = None
    for iteration in count():
        candidates = edges.selectExpr(
            "inline(array(struct(source AS node, target AS other), struct(target AS node, source AS other)))"
        ).selectExpr("node", "explode(array(node, other)) AS choice")
        leader = (
            expr(f"min_by(choice, xxhash64({iteration}, choice))")
            if iteration
            else F.min("choice")
        )
        leaders = materialize(
            reduce_output_partitions(
                candidates.groupBy("node").agg(leader.alias("leader"))
            ),
            working_dir,
        )
        labels = (
            leaders.toDF("node", "label")
            if labels is None
            else _relabel_nodes(labels, "label", leaders)
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "source", leaders), "target", leaders
        ).filter("source != target")
        normalized = contracted.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        edges = materialize(
            reduce_output_partitions(normalized.distinct()), working_dir
        )
        if (edge_count := edges.count()) <= max_remaining_edges:
            break
    if edge_count:
        labels = _relabel_nodes(
            labels,
            "label",
            materialize(
                edges.coalesce(1).mapInArrow(_merge, leaders.schema), working_dir
            ),
        )
    if iteration == 0:
        return labels.selectExpr("node", "label AS component")
    labels = materialize(labels, working_dir)
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return skew_join(labels, component_ids, ["label"]).select("node", "component")


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a small edge list, yielding each `node` with its component's minimum node as `leader`."""
    edges = pa.Table.from_batches(batches)
    parents = {}

    def find_root(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for endpoints in zip(*edges.to_pydict().values()):
        min_root, max_root = sorted(map(find_root, endpoints))
        parents[max_root] = min_root
    nodes = list(parents)
    node_type = edges["source"].type
    yield pa.record_batch(
        {
            "node": pa.array(nodes, node_type),
            "leader": pa.array(map(find_root, nodes), node_type),
        }
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    joined = skew_join(df, leaders.withColumnRenamed("node", column), [column], "left")
    return joined.withColumn(column, coalesce("leader", column)).drop("leader")


def shortest_paths(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum `steps` from each `source` to every other reachable `target`, per `keys` group.

    Edges are directed. Each iteration starts with all shortest paths of up to `max_steps` steps and doubles that
    limit by extending paths of exactly that length with every known path. Cycles cannot prevent termination,
    since only shortest paths are extended.
    """
    paths = checkpoint(
        edges.filter("source != target")
        .selectExpr(*keys, "source", "target", "1 AS steps")
        .distinct()
    )
    max_steps = 1
    while not (frontier := paths.filter(col("steps") == max_steps)).isEmpty():
        prefixes = frontier.selectExpr(*keys, "source", "target AS via")
        suffixes = paths.selectExpr(
            *keys, "source AS via", "target", f"steps + {max_steps} AS steps"
        )
        extended_paths = (
            skew_join(prefixes, suffixes, [*keys, "via"])
            .filter("source != target")
            .drop("via")
        )
        paths = checkpoint(
            paths.unionByName(extended_paths)
            .groupBy(*keys, "source", "target")
            .agg(F.min("steps").alias("steps"))
        )
        max_steps *= 2
    return paths
