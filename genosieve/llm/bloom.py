"""A blocked Bloom filter, built and probed with column expressions."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from genosieve.llm.frames import unique_column_name

# A block is one cache line of eight 64-bit words, and a key sets one bit in each word of its block.
BLOCK_WORDS = 8
# 16 bits per key, for a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# Maximum blocks to broadcast: 16 MB, or eight million keys. Larger filters are probed with a shuffle join.
BROADCAST_BLOCKS = 1 << 18


@dataclass(frozen=True)
class BlockedBloomFilter:
    """Bloom filter with `size` blocks. `blocks` has one row (`block`, `words`) per non-empty block."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, keys_per_block: int = KEYS_PER_BLOCK
    ) -> "BlockedBloomFilter":
        """Build a filter from the `key` column, sized for `num_keys` values."""
        size = num_keys // keys_per_block + 1
        key = col("key")
        words = array(*map(bit_or, _bit_masks(key)))
        return cls(
            keys.groupBy(_block(key, size).alias("block")).agg(words.alias("words")),
            size,
        )

    @property
    def is_broadcast(self) -> bool:
        """Whether the filter is small enough to be probed without a shuffle."""
        return self.size <= BROADCAST_BLOCKS

    def probe(self, df: DataFrame, key: Column, name: str) -> DataFrame:
        """Add a boolean column `name`, true if `key` may be in the set. `key` must match the inserted keys' type."""
        blocks = self.blocks.select(struct("block", "words").alias(name))
        join_condition = _block(key, self.size) == col(name)["block"]
        probed = df.join(
            broadcast(blocks) if self.is_broadcast else blocks, join_condition, "left"
        )
        bits_set = (
            col(name)["words"][i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bit_masks(key))
        )
        return probed.withColumn(name, reduce(and_, bits_set).eqNullSafe(True))

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose `key` may be in the set and rows whose `key` definitely is not."""
        match_col = unique_column_name(df, "_passes")
        probed = self.probe(df, key, match_col)
        return probed.filter(col(match_col)).drop(match_col), probed.filter(
            ~col(match_col)
        ).drop(match_col)


def split_by_bloom_filter(
    docs: DataFrame, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose `doc_id` may be in the materialized `lookup` table and rows that can skip the join.

    The latter need no shuffle. If the filter is too large to broadcast, all rows are returned as possible matches.
    """
    doc_id = col("doc_id").cast("long")
    bloom_filter = BlockedBloomFilter.of(
        lookup.select(doc_id.alias("key")), lookup.count()
    )
    return (
        bloom_filter.split(docs, doc_id)
        if bloom_filter.is_broadcast
        else (docs, docs.limit(0))
    )


def _block(key: Column, size: int) -> Column:
    return pmod(xxhash64(key), lit(size))


def _bit_masks(key: Column) -> list[Column]:
    """Return the key's single-bit mask for each word of its block. Each position uses six bits of a second hash."""
    key_hash = xxhash64(key, lit(1))
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOCK_WORDS)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
