"""Ingestion plans: parse and validate raw VCF lines, and prepare records for filtering."""

from pyspark.sql import DataFrame, SparkSession

from genosieve.analyses.intake import audit_gene_lists, validate_files
from genosieve.functions.text import stringify_array_columns
from genosieve.jobs.carried_store import CarriedStore
from genosieve.jobs.quarantine import quarantine_lines
from genosieve.jobs.record_table import write_record_table
from genosieve.operators import calls
from genosieve.operators.multiallelic import split_multiallelic_records
from genosieve.plans.folder import DataFolder
from genosieve.schema import GNOMAD_FREQUENCY, SITE_COLUMNS, VARIANT_KEY
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.sources.vcf import parse_samples
from genosieve.sources.vcf_headers import parse_declared_fields, read_headers
from genosieve.storage.working import resolve_output_path


def vcf_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw VCF lines into typed rows, one per valid line and sample, using names from each file's header."""
    lines = DataFolder(spark, data_dir).lines
    return stringify_array_columns(
        parse_samples(lines, read_headers(lines)).selectExpr(
            *(
                "file_id",
                "line_no",
                "sample_no",
                *SITE_COLUMNS,
                "qual",
                "filters",
                "split_from_multi_allelic",
            ),
            *(GNOMAD_FREQUENCY, "sample_id", "calls", "allele_depths", "depth"),
        )
    )


def vcf_records_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw VCF lines using the `vcf_records` schema and return each file's load result or rejection reason."""
    return write_record_table(
        DataFolder(spark, data_dir).lines,
        resolve_output_path(spark, output, "vcf_records"),
    ).files


def vcf_line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return malformed VCF lines so that they cannot fail a run."""
    return quarantine_lines(
        DataFolder(spark, data_dir).lines,
        resolve_output_path(spark, output, "checked_lines"),
    )


def vcf_header_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from each file's header to expose array/scalar mismatches between files."""
    return parse_declared_fields(DataFolder(spark, data_dir).lines)


def vcf_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header, frequency field, sample, line format and sort order before a run."""
    data = DataFolder(spark, data_dir)
    return validate_files(data.lines, data.deliveries)


def gene_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gene list entries that would silently match nothing, and suggest corrections."""
    data = DataFolder(spark, data_dir)
    return audit_gene_lists(data.table("gene_lists"), data.table("consequences"))


def prepare_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loaded record with its variant key and the population frequency used for filtering."""
    variants = calls.prepare_variants(DataFolder(spark, data_dir).records)
    return variants.selectExpr(
        "file_id", *VARIANT_KEY, "split_from_multi_allelic", GNOMAD_FREQUENCY
    )


def carried_variants(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the variants carried by each file's first sample, based on read depths and before annotation."""
    carried_calls = DataFolder(spark, data_dir, settings).carried()
    return stringify_array_columns(
        carried_calls.selectExpr(
            *(
                "file_id",
                "biospecimen_id",
                *VARIANT_KEY,
                "ad",
                "dp",
                "variant_allele_fraction",
            ),
            *("calls", "adjusted_calls", "filters", "max_gnomad_topmed"),
        )
    )


def split_multiallelic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split multiallelic records into one trimmed variant per alternate allele so they can join to annotations."""
    split_records = split_multiallelic_records(DataFolder(spark, data_dir).records)
    return stringify_array_columns(
        split_records.selectExpr(
            "file_id",
            *VARIANT_KEY,
            "allele_no",
            "biospecimen_id",
            "other_depth",
            "alt_depth",
            "calls",
            GNOMAD_FREQUENCY,
        )
    )


def carried_store_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge carried variants from loaded records and new VCF files into the store, and return its contents."""
    data = DataFolder(spark, data_dir)
    store = CarriedStore(spark, resolve_output_path(spark, output, "carried_store"))
    store.merge_records(data.records, data.deliveries)
    store.merge_vcf_lines(data.lines, data.deliveries)
    return store.rows()
