"""Convert VCF records to calls, each with one variant, one sample and the genotype supported by its reads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, greatest, lit
from pyspark.sql.types import ArrayType

from genosieve.functions.genotypes import (
    adjusted_calls,
    allele_fraction,
    alternate_copies,
    is_carried,
)
from genosieve.functions.variants import chromosome_name, single_alternate_allele
from genosieve.schema import GENOTYPE_FIELDS, SITE_COLUMNS, require_columns
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings


def prepare_variants(
    records: DataFrame, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the variant key columns and cast each frequency column to a double, without dropping any records.

    `start` is converted to 1-based. `alternate` is null unless the record has exactly one alternate allele, so
    other records match no annotation. A frequency column may be a scalar or an array, whose first element is used.
    """
    require_columns(
        records, SITE_COLUMNS + settings.frequency_columns, "the table of VCF records"
    )
    array_columns = {
        field.name.lower()
        for field in records.schema
        if isinstance(field.dataType, ArrayType)
    }
    frequency_exprs = {
        name: (get(name, 0) if name.lower() in array_columns else col(name)).try_cast(
            "double"
        )
        for name in settings.frequency_columns
    }
    key_exprs = {
        "chromosome": chromosome_name("contig_name"),
        "start": expr("start + 1L"),
        "reference": col("reference_allele"),
        "alternate": single_alternate_allele("alternate_alleles"),
    }
    return records.withColumns(key_exprs | frequency_exprs)


def with_genotype(variants: DataFrame, genotype_expr: str) -> DataFrame:
    """Flatten a genotype struct, given as a SQL expression, into `biospecimen_id`, `ad`, `dp` and `calls`."""
    fields = {"biospecimen_id": "sample_id"} | GENOTYPE_FIELDS
    return variants.selectExpr(
        "*", *(f"{genotype_expr}.{field} AS {name}" for name, field in fields.items())
    )


def with_adjusted_calls(
    genotypes: DataFrame, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the allele fraction, adjusted calls, `copies`, `carried` and maximum population frequency (0 if unknown)."""
    with_metrics = genotypes.withColumns(
        {
            "variant_allele_fraction": allele_fraction("ad"),
            "max_gnomad_topmed": greatest(lit(0.0), *settings.frequency_columns),
        }
    )
    call_args = (col("variant_allele_fraction"), col("calls"), settings.min_fraction)
    column_builders = {
        "adjusted_calls": adjusted_calls,
        "copies": alternate_copies,
        "carried": is_carried,
    }
    return with_metrics.withColumns(
        {name: builder(*call_args) for name, builder in column_builders.items()}
    )


def first_sample_calls(
    records: DataFrame, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one call per record for the first sample, which is the biospecimen the file belongs to."""
    return with_adjusted_calls(
        with_genotype(prepare_variants(records, settings), "get(genotypes, 0)"),
        settings,
    )


def every_sample_calls(
    records: DataFrame, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one call per record and genotype, with the genotype's 1-based index as `sample_no`."""
    samples = prepare_variants(records, settings).selectExpr(
        "*", "posexplode(genotypes) AS (place, genotype)"
    )
    return with_adjusted_calls(
        with_genotype(samples.selectExpr("*", "place + 1 AS sample_no"), "genotype"),
        settings,
    )


def is_plain_site() -> Column:
    """Return whether a call is biallelic and was not split from a multiallelic site."""
    return expr("NOT split_from_multi_allelic AND alternate IS NOT NULL")


def is_carried_call() -> Column:
    """Return whether a call is at an unsplit biallelic site and its sample carries the variant."""
    return is_plain_site() & col("carried")


def carried_calls(
    records: DataFrame, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the calls for variants carried by each file's first sample. This is the input to most analyses."""
    return first_sample_calls(records, settings).filter(is_carried_call())


def sequenced_samples(records: DataFrame) -> DataFrame:
    """Return each distinct `biospecimen_id` that is the first sample of a record, even if it carries no variants."""
    samples = records.selectExpr("get(genotypes, 0).sample_id AS biospecimen_id")
    return samples.filter("biospecimen_id IS NOT NULL").distinct()
