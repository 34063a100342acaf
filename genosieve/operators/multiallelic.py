"""Split multiallelic records, which would otherwise match no annotation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, reverse
from pyspark.sql.types import ArrayType

from genosieve.errors import InputError
from genosieve.functions.variants import common_prefix_length
from genosieve.operators.calls import (
    prepare_variants,
    with_adjusted_calls,
    with_genotype,
)
from genosieve.schema import GNOMAD_FREQUENCY, require_columns
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings


def split_multiallelic_records(records: DataFrame) -> DataFrame:
    """Split each multiallelic record into one row per A/C/G/T-only alternate, using the first sample's genotype.

    `allele_no` is the alternate's 1-based index, `alt_depth` its read depth and `other_depth` the total depth of all
    other alleles. In `calls`, this alternate is recoded as 1 and the other alternates as 0. Alleles are trimmed to
    match their representation in the annotation sources.
    """
    require_columns(records, [GNOMAD_FREQUENCY], "the table of VCF records")
    if not isinstance(records.schema[GNOMAD_FREQUENCY].dataType, ArrayType):
        raise InputError(
            f"splitting records needs {GNOMAD_FREQUENCY} as a list with one value per alternate allele"
        )
    multiallelic = records.filter("size(alternate_alleles) > 1").withColumn(
        "frequencies", col(GNOMAD_FREQUENCY)
    )
    alleles = (
        with_genotype(prepare_variants(multiallelic), "get(genotypes, 0)")
        .drop("alternate")
        .selectExpr("*", "posexplode(alternate_alleles) AS (place, alternate)")
        .filter(col("alternate").rlike(r"\A[ACGT]+\z"))
        .withColumn("allele_no", col("place") + 1)
    )
    other_depths = (
        "filter(ad, (reads, allele) -> allele != allele_no AND reads IS NOT NULL)"
    )
    allele_exprs = {
        "alt_depth": "get(ad, allele_no)",
        "other_depth": f"aggregate({other_depths}, CAST(NULL AS BIGINT), (total, reads) -> coalesce(total, 0) + reads)",
        "calls": "transform(calls, called -> if(called > 0, int(called = allele_no), called))",
        GNOMAD_FREQUENCY: "try_cast(get(frequencies, place) AS DOUBLE)",
    }
    split_records = alleles.withColumns(
        {name: F.expr(expr) for name, expr in allele_exprs.items()}
    )
    return trim_alleles(split_records.drop("place", "frequencies"))


def trim_alleles(variants: DataFrame) -> DataFrame:
    """Trim the alleles' common suffix, then their common prefix, keeping at least one base in each."""
    allele_columns = ("reference", "alternate")
    suffix_trimmed = variants.withColumn(
        "_shared", common_prefix_length(*map(reverse, allele_columns))
    ).withColumns(
        {
            name: F.expr(f"left({name}, length({name}) - _shared)")
            for name in allele_columns
        }
    )
    trimmed = suffix_trimmed.withColumn(
        "_shared", common_prefix_length(*map(col, allele_columns))
    ).withColumns(
        {name: F.expr(f"substr({name}, _shared + 1)") for name in allele_columns}
        | {"start": F.expr("start + _shared")}
    )
    return trimmed.drop("_shared")


def carried_split_calls(
    records: DataFrame, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the split alternates carried by the first sample, comparing each one's depth with all other alleles."""
    split_records = split_multiallelic_records(records).withColumn(
        "ad", array("other_depth", "alt_depth")
    )
    return with_adjusted_calls(split_records, settings).filter("carried")
