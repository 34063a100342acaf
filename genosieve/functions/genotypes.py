"""Column expressions for a single sample's genotype: read depths, allele fraction and calls."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    expr,
    get,
    least,
    lit,
    size,
    try_divide,
    when,
    zeroifnull,
)


def reference_reads(allele_depths: Column | str) -> Column:
    """Return the read depth of the reference allele; null if missing."""
    return get(allele_depths, 0)


def alternate_reads(allele_depths: Column | str) -> Column:
    """Return the read depth of the first alternate allele; null if missing."""
    return get(allele_depths, 1)


def informative_reads(allele_depths: Column | str) -> Column:
    """Sum the reference and alternate read depths; null if either is missing."""
    return reference_reads(allele_depths).cast("long") + alternate_reads(allele_depths)


def allele_fraction(allele_depths: Column | str) -> Column:
    """Compute the alternate allele fraction; null if a depth is missing or there are no reads."""
    return try_divide(alternate_reads(allele_depths), informative_reads(allele_depths))


def copies_by_fraction(fraction: Column, min_fraction: float) -> Column:
    """Map an allele fraction to 0, 1 or 2 copies, with inclusive heterozygous bounds; null if the fraction is null."""
    return (
        when(fraction < min_fraction, 0)
        .when(fraction > 1 - min_fraction, 2)
        .when(fraction.isNotNull(), 1)
    )


def adjusted_calls(fraction: Column, calls: Column, min_fraction: float) -> Column:
    """Infer a diploid genotype from the allele fraction, falling back to `calls` if the fraction is null."""
    genotype_by_copies = expr("array(array(0, 0), array(0, 1), array(1, 1))")
    return coalesce(
        get(genotype_by_copies, copies_by_fraction(fraction, min_fraction)), calls
    )


def is_carried(fraction: Column, calls: Column, min_fraction: float) -> Column:
    """Check whether the adjusted calls differ from [0, 0]. True for no-calls and haploid calls; nulls propagate."""
    return coalesce(fraction >= min_fraction, calls != expr("array(0, 0)"))


def alternate_copies(fraction: Column, calls: Column, min_fraction: float) -> Column:
    """Count alternate allele copies in the adjusted calls, capped at 2. A no-call counts as 0."""
    called_copies = zeroifnull(size(calls) - size(array_remove(calls, 1)))
    return coalesce(
        copies_by_fraction(fraction, min_fraction), least(called_copies, lit(2))
    )


def passed_filters(filters: Column) -> Column:
    """Check whether a record's filters are exactly [PASS]; never null."""
    return filters.eqNullSafe(expr("array('PASS')"))
