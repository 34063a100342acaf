"""A DataFrame-backed Bloom filter over variants, used to discard calls before a shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, expr

from genosieve.functions.variants import variant_hash
from genosieve.operators.joins import skew_join
from genosieve.operators.sizes import estimated_bytes
from genosieve.storage.working import materialize

# Filters with up to this many 64-bit words are broadcast: at most 128 MB of rows, regardless of source size.
BROADCAST_WORDS = 1 << 23
# Six bits per variant and four variants per word give a false positive rate of about 0.4%.
BITS_PER_VARIANT = 6
VARIANTS_PER_WORD = 4
# Sources of up to UNCOUNTED_BYTES skip the distinct count and use UNCOUNTED_WORDS. That is enough for a source of
# this size, and only non-zero words take up space.
UNCOUNTED_BYTES = 8 << 20
UNCOUNTED_WORDS = 1 << 20


@dataclass(frozen=True)
class VariantScreen:
    """A blocked Bloom filter for testing membership in a set of variants.

    Each variant sets a few bits in one of `size` words. `words` has one row (`word_no`, `word`) per non-zero word.
    Exceeding the capacity raises the false positive rate but never causes false negatives.
    """

    words: DataFrame
    size: int

    @classmethod
    def of(cls, variants: DataFrame, size: int | None = None) -> "VariantScreen":
        """Build a filter from variants, allowing duplicates. By default, size it to fit, up to the broadcast limit."""
        return cls.of_hashes(variants, variant_hash(), size)

    @classmethod
    def of_hashes(
        cls, df: DataFrame, hash_expr: Column, size: int | None = None
    ) -> "VariantScreen":
        """Build a filter like `of`, but from precomputed `variant_hash` values."""
        size = size or min(_estimate_filter_words(df, hash_expr), BROADCAST_WORDS)
        words = (
            _with_probe_columns(df, hash_expr, size)
            .groupBy("word_no")
            .agg(expr("bit_or(_bits) AS word"))
        )
        return cls(words, size)

    def stored(self) -> "VariantScreen":
        """Return a materialized copy of the filter to avoid recomputing it in every job that uses it."""
        return VariantScreen(materialize(self.words), self.size)

    def mark(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column `name` indicating whether the row's variant may be in the set."""
        probes = _with_probe_columns(df, variant_hash(), self.size)
        if self.size <= BROADCAST_WORDS:
            joined = probes.join(broadcast(self.words), "word_no", "left")
        else:
            joined = skew_join(probes, self.words, ["word_no"], "left")
        return joined.selectExpr(
            "* EXCEPT (word_no, word, _bits, _hash)",
            f"(word & _bits) <=> _bits AS {name}",
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows whose variant may be in the set."""
        return self.mark(df, "_passes").filter("_passes").drop("_passes")


def _estimate_filter_words(df: DataFrame, hash_expr: Column) -> int:
    if estimated_bytes(df) <= UNCOUNTED_BYTES:
        return UNCOUNTED_WORDS
    return df.agg(approx_count_distinct(hash_expr)).first()[0] // VARIANTS_PER_WORD + 1


def _with_probe_columns(df: DataFrame, hash_expr: Column, size: int) -> DataFrame:
    # Each 6-bit group, starting from the hash's most significant bits, selects one bit of the word.
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {58 - 6 * i}) & 63))"
        for i in range(BITS_PER_VARIANT)
    )
    return df.withColumn("_hash", hash_expr).selectExpr(
        "*", f"pmod(_hash, {size}) AS word_no", f"{bitmask} AS _bits"
    )
