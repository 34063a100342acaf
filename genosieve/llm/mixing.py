"""Mix sources to target weights by Poisson resampling, using only column expressions.

A source's sampling rate is its target size divided by its actual size. Each document's copy count is drawn from a
Poisson distribution with that mean. Sampling uses a hash of the document, so reruns and task retries are deterministic.
"""

import math
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from genosieve.errors import SettingsError
from genosieve.llm.frames import (
    materialize_and_free_shuffle,
    text_or_empty,
    flatten_struct,
    unique_column_name,
)
from genosieve.session import get_shuffle_partitions

# Broadcast threshold for the rates table. Each row is estimated as its source name plus `RATE_ROW_BYTES`.
BROADCAST_BYTES = 16 << 20
RATE_ROW_BYTES = 64
# Documents with more copies than this are replicated across multiple tasks.
COPIES_PER_TASK = 1024
# Counts more than this many standard deviations from the mean are too unlikely for a 53-bit uniform sample to resolve.
TAIL_DEVIATIONS = 10


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each `source` to its target share of the text, and return the rows in random order.

    Shares are proportional to `weights`; unlisted sources are dropped. Without `weights`, shares are proportional to
    source size raised to `exponent`, which upweights small sources. The expected output size is `epochs` times the
    input size. A document's size is its UTF-8 byte length plus one, so empty texts still count.

    Adds `rate`, `copy` (zero-based) and `shuffle_key`, replacing any existing columns with those names. The result is
    sorted by `shuffle_key`. Null is treated as a separate source, and null text as empty. Sampling is keyed on
    `doc_id` and `text`, so duplicate rows get the same copy count. Empty input returns an empty result.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise SettingsError("weights and epochs must be finite and not negative")
    rates = materialize_and_free_shuffle(
        _with_count_range(compute_sampling_rates(docs, weights, exponent, epochs))
    )
    table_bytes, max_copies = rates.agg(
        zeroifnull(F.sum(zeroifnull(octet_length("source")) + RATE_ROW_BYTES)),
        zeroifnull(F.max("most")),
    ).first()

    params_col, hash_col, count_col, start_col, copy_col, output_col = (
        unique_column_name(docs, prefix)
        for prefix in ("_law", "_identity", "_count", "_first", "_copy", "_added")
    )
    poisson_params = rates.select(struct("*").alias(params_col))
    join_condition = col("source").cast("string").eqNullSafe(col(params_col)["source"])
    sampled = (
        docs.join(
            (
                broadcast(poisson_params)
                if table_bytes <= BROADCAST_BYTES
                else poisson_params
            ),
            join_condition,
        )
        .withColumn(hash_col, xxhash64(lit(seed), "doc_id", "text"))
        .withColumn(
            count_col,
            explode(
                array(
                    _poisson_quantile(_hash_to_uniform(col(hash_col)), col(params_col))
                )
            ),
        )
        .filter(col(count_col) > 0)
        .withColumn(
            start_col,
            explode(sequence(lit(0), col(count_col) - 1, lit(COPIES_PER_TASK))),
        )
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    if max_copies > COPIES_PER_TASK:
        sampled = sampled.repartition(num_partitions, hash_col, start_col)
    copies = sampled.withColumn(
        copy_col,
        explode(
            sequence(start_col, least(col(start_col) + COPIES_PER_TASK, count_col) - 1)
        ),
    )
    outputs = struct(
        col(params_col)["rate"].alias("rate"),
        col(copy_col).alias("copy"),
        _hash_to_uniform(xxhash64(hash_col, copy_col)).alias("shuffle_key"),
    )
    mixed = flatten_struct(
        copies.withColumn(output_col, outputs).drop(
            params_col, hash_col, count_col, start_col, copy_col
        ),
        output_col,
    )
    # Keys are uniformly distributed, so range partition directly and avoid the sampling pass of a global sort.
    partition_id = floor(col("shuffle_key") * num_partitions).cast("int")
    return mixed.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the `size`, target `share` and `rate` (mean copies per document) of each `source`. See `mix_sources`."""
    sizes = docs.groupBy(col("source").cast("string").alias("source")).agg(
        F.sum(octet_length(text_or_empty()).cast("long") + 1).alias("size")
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", lit(exponent)))
    else:
        entries = (
            (name, float(weight))
            for name, weight in weights.items()
            if name is not None
        )
        weight_map = create_map(*map(lit, chain.from_iterable(entries))).cast(
            "map<string, double>"
        )
        weight = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
            weight_map[col("source")]
        )
        weighted = sizes.withColumn("weight", zeroifnull(weight))
    weighted = materialize_and_free_shuffle(weighted)
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * epochs * (total_size or 0) / col("size")
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def _with_count_range(rates: DataFrame) -> DataFrame:
    """Add the copy count bounds (`least`, `most`) and the probability of the lower bound (`chance`).

    The probability is derived by normalizing the PMF over that range, which avoids underflow in `exp(-rate)`.
    """
    margin = TAIL_DEVIATIONS * (sqrt("rate") + 1)
    bounded = rates.withColumns(
        {
            "least": greatest(floor(col("rate") - margin), lit(0)),
            "most": ceil(col("rate") + margin),
        }
    )
    descending_counts = sequence("most", col("least") + 1, lit(-1))
    relative_mass = aggregate(
        descending_counts, lit(1.0), lambda acc, count: 1 + acc * col("rate") / count
    )
    return bounded.withColumn("chance", 1 / relative_mass)


def _poisson_quantile(uniform: Column, params: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds `uniform` (the inverse CDF)."""

    def make_state(count: Column, probability: Column, remaining: Column) -> Column:
        return struct(
            count.alias("count"), probability.alias("chance"), remaining.alias("left")
        )

    def advance(state: Column, count: Column) -> Column:
        next_state = make_state(
            count,
            state["chance"] * params["rate"] / count,
            state["left"] - state["chance"],
        )
        return when(state["left"] >= state["chance"], next_state).otherwise(state)

    counts = sequence(params["least"] + 1, params["most"])
    return aggregate(
        counts, make_state(params["least"], params["chance"], uniform), advance
    )["count"]


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map the top 53 bits of a hash to a uniform value in [0, 1)."""
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)
