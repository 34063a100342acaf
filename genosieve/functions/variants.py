"""Column expressions for the variant key: chromosome names, sort order and alleles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_position,
    concat_ws,
    expr,
    get,
    least,
    left,
    length,
    lpad,
    size,
    split,
    when,
    zip_with,
)

from genosieve.schema import VARIANT_KEY

# Prefix stripped from contig names: "chr" and anything else before the first digit, X, Y or M.
CONTIG_PREFIX = r"(?i)^chr[^0-9XYM]*"
AUTOSOMES = tuple(str(number) for number in range(1, 23))
SEX_CHROMOSOMES = ("X", "Y", "x", "y")


def chromosome_name(contig: str) -> Column:
    """Normalize a contig name to a chromosome name: chr1 and CHR1 become 1, Chrx becomes x, MT is unchanged.

    The regex costs more than parsing the rest of the record, so the two common forms (a number with or without
    "chr") take a fast path based on string comparison.
    """
    return expr(
        f"""CASE WHEN {contig} BETWEEN 'chr0' AND 'chr9' THEN substr({contig}, 4)
                 WHEN {contig} BETWEEN '0' AND '9' THEN {contig}
                 ELSE regexp_replace({contig}, '{CONTIG_PREFIX}', '')
            END"""
    )


def single_alternate_allele(alternates: Column | str) -> Column:
    """Return the alternate allele of a biallelic record; null otherwise."""
    return when(size(alternates) == 1, get(alternates, 0))


def karyotype_key(chromosome: Column) -> Column:
    """Build the two-character chromosome sort key used in reports: 01 to 09, 0M, 10 to 22, 2X, 2Y, MT."""
    return lpad(
        chromosome, 2, when(chromosome.isin(*SEX_CHROMOSOMES), "2").otherwise("0")
    )


def is_autosomal() -> Column:
    """Check whether `chromosome` is one of "1" to "22"."""
    return expr(f"chromosome IN {AUTOSOMES}")


def has_complete_variant_key() -> Column:
    """Check whether all four variant key columns are non-null, as required to match in a join."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in VARIANT_KEY))


def variant_label() -> Column:
    """Format the variant key as a string, such as 7:140753336:A:T."""
    return concat_ws(":", *VARIANT_KEY)


def variant_hash() -> Column:
    """Compute a 64-bit hash of the variant key that is independent of the integer width of `start`."""
    return expr(
        "xxhash64(CAST(chromosome AS STRING), CAST(start AS BIGINT), reference, alternate)"
    )


def common_prefix_length(first: Column, second: Column) -> Column:
    """Return the common prefix length of two alleles, capped so that trimming leaves at least one base in each."""
    max_length = least(length(first), length(second)) - 1
    matches = zip_with(
        split(left(first, max_length), ""),
        split(left(second, max_length), ""),
        lambda a, b: a == b,
    )
    first_mismatch = array_position(array_append(matches, False), False)
    return when(max_length > 0, first_mismatch - 1).otherwise(0).cast("int")
