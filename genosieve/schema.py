"""Column names shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from genosieve.errors import InputError

# Variant join key: chromosome without "chr", 1-based start, reference allele and one alternate allele.
VARIANT_KEY = ("chromosome", "start", "reference", "alternate")

# Position and alleles of a VCF record; this `start` is 0-based.
SITE_COLUMNS = ("contig_name", "start", "reference_allele", "alternate_alleles")
# Maps each call column to its source field in the record's genotype.
GENOTYPE_FIELDS = {"ad": "allele_depths", "dp": "depth", "calls": "calls"}

GNOMAD_FREQUENCY = "info_gnomad_3_1_1_af"
TOPMED_FREQUENCY = "info_topmed_af"

# Report columns from each source, in output order.
CONSEQUENCE_COLUMNS = (
    "consequence",
    "vep_impact",
    "symbol",
    "ensembl_gene_id",
    "refseq_mrna_id",
    "hgvsc",
    "hgvsp",
)
CALL_COLUMNS = (
    "ad",
    "dp",
    "variant_allele_fraction",
    "calls",
    "adjusted_calls",
    "filters",
    "biospecimen_id",
    GNOMAD_FREQUENCY,
    "max_gnomad_topmed",
)
DAMAGE_COLUMNS = (
    "damage_pred_count",
    "pred_count_ratio_d2t",
    "twinsuk_af",
    "alspac_af",
    "uk10k_af",
)
CLINVAR_COLUMNS = ("variation_id", "clin_sig", "conditions")
HGMD_COLUMNS = ("hgmd_id", "variant_class", "phen")

ANNOTATION_COLUMNS = (
    VARIANT_KEY + CONSEQUENCE_COLUMNS + DAMAGE_COLUMNS + CLINVAR_COLUMNS + HGMD_COLUMNS
)
REPORT_COLUMNS = (
    VARIANT_KEY
    + CONSEQUENCE_COLUMNS
    + CALL_COLUMNS
    + DAMAGE_COLUMNS
    + CLINVAR_COLUMNS
    + HGMD_COLUMNS
)


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return `df` if it has all required columns; otherwise raise `InputError` naming the table and missing columns."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name.lower() not in existing_columns]
    if missing_columns:
        raise InputError(
            f"{table_name} lacks the required column(s): {', '.join(missing_columns)}"
        )
    return df
