"""Generate one variant report per VCF file."""

import datetime
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from genosieve.errors import InputError
from genosieve.jobs.text_scan import TextScanResult, scan_text
from genosieve.operators.annotation import (
    join_annotation_sources,
    build_annotation_for_genes,
    prune_sources_to_calls,
)
from genosieve.operators.filtering import (
    UNKNOWN_SAMPLE,
    filter_candidates,
    report_layout,
)
from genosieve.operators.joins import skew_join
from genosieve.session import run_concurrently
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.sinks.file_names import digest, safe_file_name, is_too_long
from genosieve.sinks.reports import SUFFIX, report_stem, write_file_reports
from genosieve.sources.annotations import AnnotationPaths, AnnotationSources
from genosieve.sources.gene_lists import read_gene_list
from genosieve.sources.vcf_files import VcfFiles
from genosieve.sources.vcf_headers import validate_files
from genosieve.storage.locations import Location
from genosieve.storage.working import materialize, write_table

DEFAULT_BASENAME = "variant-filtering"
MAX_LOGGED_REJECTIONS = 100

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportRun:
    """Output of a report run.

    Attributes:
        rows: the rows of all reports, each with the `file_id` (the URI) of its VCF file.
        files: per VCF file, either its `report` path (relative to the output directory) or its rejection `reason`.
            `shortened` is true if `sample` was truncated to fit the report's file name.
    """

    rows: DataFrame
    files: DataFrame


def write_all_gene_reports(
    spark: SparkSession,
    vcf_paths: str | Sequence[str],
    annotation_paths: AnnotationPaths,
    output_dir: str,
    settings: FilterSettings = DEFAULT_SETTINGS,
    basename: str = DEFAULT_BASENAME,
    run_date: datetime.date | None = None,
) -> ReportRun:
    """Write each VCF file's deleterious variants in all genes to `<input name>-<tag>/DATE_BASENAME_SAMPLE.tsv.gz`."""
    stem = report_stem(spark, basename, run_date)
    return _write_reports(
        spark, vcf_paths, annotation_paths, output_dir, settings, stem, genes=None
    )


def write_gene_list_reports(
    spark: SparkSession,
    gene_list_path: str,
    vcf_paths: str | Sequence[str],
    annotation_paths: AnnotationPaths,
    output_dir: str,
    settings: FilterSettings = DEFAULT_SETTINGS,
    basename: str = DEFAULT_BASENAME,
    run_date: datetime.date | None = None,
) -> ReportRun:
    """Write each VCF file's deleterious variants in the listed genes to `<input name>-<tag>/DATE_BASENAME.tsv.gz`."""
    genes = read_gene_list(spark, gene_list_path)
    stem = report_stem(spark, basename, run_date)
    return _write_reports(
        spark, vcf_paths, annotation_paths, output_dir, settings, stem, genes
    )


def _write_reports(
    spark: SparkSession,
    vcf_paths: str | Sequence[str],
    annotation_paths: AnnotationPaths,
    output_dir: str,
    settings: FilterSettings,
    stem: str,
    genes: DataFrame | None,
) -> ReportRun:
    vcf_files, sources = run_concurrently(
        spark,
        lambda: VcfFiles.open(spark, vcf_paths),
        lambda: annotation_paths.read(spark, settings.known_sources).usable(),
    )
    if Location(spark, output_dir).names():
        raise InputError(f"the output folder {output_dir} is not empty")

    annotation = build_annotation_for_genes(sources, genes)
    vcf_files, scan = vcf_files.read_through(
        lambda lines: scan_text(lines, settings, annotation)
    )

    def materialize_report_rows() -> DataFrame:
        pruned_sources = (
            sources if annotation.scope else prune_sources_to_calls(sources, scan.calls)
        )
        annotation_rows = (
            annotation.rows
            if pruned_sources is sources
            else join_annotation_sources(pruned_sources)
        )
        return materialize(
            report_layout(
                scan.confirmed(filter_candidates(scan.calls, annotation_rows, settings))
            )
        )

    def write_manifest() -> DataFrame:
        report_names = _build_report_names(
            vcf_files, scan, sources, stem, with_sample=genes is None
        )
        manifest = write_table(report_names, f"{output_dir}/files.parquet")
        log_rejected_files(manifest)
        return manifest

    rows, files = run_concurrently(spark, materialize_report_rows, write_manifest)
    write_file_reports(
        rows, files.filter("report IS NOT NULL"), rows.columns[1:], output_dir
    )
    Location(spark, output_dir).child("_SUCCESS").write_text("")
    return ReportRun(rows, files)


def _build_report_names(
    vcf_files: VcfFiles,
    scan: TextScanResult,
    sources: AnnotationSources,
    stem: str,
    with_sample: bool,
) -> DataFrame:
    files = validate_files(vcf_files.listed, scan.headers)
    sample = lit(None).cast("string")
    if with_sample:
        chromosomes = sources.consequences.select("chromosome").distinct()
        matched_chromosomes = skew_join(
            scan.confirmed(scan.chromosomes.distinct()), chromosomes, ["chromosome"]
        )
        files = files.join(
            matched_chromosomes.select("file_id", "biospecimen_id").distinct(),
            "file_id",
            "left",
        )
        sample = coalesce("biospecimen_id", lit(UNKNOWN_SAMPLE))
    name = concat_ws("_", lit(stem), sample)
    report_exprs = {
        "report": concat_ws(
            "/", _unique_folder_name(col("file_id")), safe_file_name(name, SUFFIX)
        ),
        "sample": sample,
        "shortened": is_too_long(name, SUFFIX),
    }
    columns = (
        when(col("reason").isNull(), expr).alias(column)
        for column, expr in report_exprs.items()
    )
    return files.select("file_id", *columns, "reason")


def log_rejected_files(files: DataFrame) -> None:
    """Log a warning for up to `MAX_LOGGED_REJECTIONS` rejected files. The stored manifest lists all of them."""
    rejected = (
        files.filter("reason IS NOT NULL")
        .orderBy("file_id")
        .take(MAX_LOGGED_REJECTIONS + 1)
    )
    for file in rejected[:MAX_LOGGED_REJECTIONS]:
        log.warning("refused %s: %s", file.file_id, file.reason)
    if len(rejected) > MAX_LOGGED_REJECTIONS:
        log.warning(
            "more files were refused; see the table of files in the output folder"
        )


def _unique_folder_name(uri: Column) -> Column:
    """Build a folder name from the input file name, adding a digest of its full path to avoid collisions."""
    name = regexp_replace(substring_index(uri, "/", -1), r"(\.vcf)?(\.b?gz)?\z", "")
    return safe_file_name(concat_ws("-", name, digest(uri)))
