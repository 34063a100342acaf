"""Exact prefix filtering to prune large groups of sets that overlap heavily but mostly miss the similarity threshold.

Shingles are sorted by ascending frequency within the group. If two sets are similar, their rarest shared shingle must
fall in a prefix of both: the first quarter of the larger set and the first seventh of the smaller one, at a Jaccard
threshold of 0.75 (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008).
Pages that only share a template or a passage have disjoint prefixes, so they never need to be compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    desc,
    explode,
    expr,
    length,
    row_number,
)

from genosieve.llm.arrays import unpack
from genosieve.llm.frames import materialize_and_free_shuffle
from genosieve.operators.joins import skew_join


def possible_partners(members: DataFrame, folder: str, percent: int) -> DataFrame:
    """Return `group`, `node` and `leads` for members that may be similar to a member with a different `label`.

    At least one member of each candidate pair has `leads` set. A member's `payload` is its set of 64-bit shingles.
    """

    @arrow_udf("array<long>")
    def unpack_shingles(payloads: pa.Array) -> pa.Array:
        shingles, offsets = unpack(payloads, np.int64)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), shingles)

    join_keys = ["group", "shingle"]
    set_size = (length("payload") / 8).cast("long").alias("size")
    shingles_df = members.select(
        "group",
        "node",
        "label",
        set_size,
        explode(unpack_shingles("payload")).alias("shingle"),
    )
    shingle_counts_df = materialize_and_free_shuffle(
        shingles_df.groupBy(*join_keys).count().filter("count > 1"), folder
    )
    # Rank by descending frequency so that dropping shingles unique to one member does not affect the ranks.
    rank = (
        row_number()
        .over(Window.partitionBy("group", "node").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    ranked_df = (
        skew_join(shingles_df, shingle_counts_df, join_keys)
        .withColumn("rank", rank)
        .filter(f"100 * rank >= {percent} * size")
    )
    in_short_prefix = f"{100 + percent} * rank >= {2 * percent} * size AS foremost"
    prefixes_df = materialize_and_free_shuffle(
        ranked_df.selectExpr(*join_keys, "node", "label", in_short_prefix), folder
    )

    label_stats_df = prefixes_df.groupBy(*join_keys).agg(
        expr("min(label) != max(label) AS mixed"),
        expr("min(label) FILTER (WHERE foremost) AS first_leader"),
        expr("max(label) FILTER (WHERE foremost) AS last_leader"),
    )
    return (
        skew_join(
            prefixes_df,
            label_stats_df.filter("mixed AND first_leader IS NOT NULL"),
            join_keys,
        )
        .filter("foremost OR label != first_leader OR label != last_leader")
        .groupBy("group", "node")
        .agg(bool_or("foremost").alias("leads"))
    )
