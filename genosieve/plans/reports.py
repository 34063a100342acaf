"""Plans that turn filtered variants into reports, exports, findings and counts."""

from pyspark.sql import DataFrame, SparkSession

from genosieve.analyses import findings
from genosieve.jobs.annotated_vcf import write_annotated_vcfs
from genosieve.jobs.cohort_run import CohortRun
from genosieve.operators.annotation import canonical_consequences
from genosieve.operators.calls import first_sample_calls
from genosieve.operators.filtering import report_layout, resolve_sample_names
from genosieve.plans.folder import DataFolder
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.sinks.reports import report_stem, with_sort_rank, write_report
from genosieve.sinks.sites_vcf import format_site_lines, write_sites_vcf
from genosieve.storage.locations import Location
from genosieve.storage.working import materialize, resolve_output_path


def sorted_cohort_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    basename: str = "cohort",
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write one report for all loaded files to `<output>/DATE_BASENAME.tsv.gz` and return its rows with sort ranks."""
    stem = report_stem(spark, basename)
    report = materialize(
        report_layout(DataFolder(spark, data_dir, settings).deleterious())
    )
    write_report(report, resolve_output_path(spark, output, "reports"), stem)
    return with_sort_rank(report)


def cohort_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = 8,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Filter all loaded files in batches and return the ledger of completed files.

    Rerunning with the same `output` resumes the run, skipping files already in the ledger.
    """
    data = DataFolder(spark, data_dir, settings)
    job = CohortRun(spark, resolve_output_path(spark, output, "cohort_run"), settings)
    job.run(data.records, data.sources, batches)
    return job.ledger()


def annotated_vcf_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export delivered VCFs with genes, impact, database matches and filter outcome in INFO; return the data lines."""
    data = DataFolder(spark, data_dir, settings)
    return write_annotated_vcfs(
        data.lines,
        data.sources,
        resolve_output_path(spark, output, "annotated"),
        settings,
    )


def report_sample_names(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resolve the sample name for each loaded file's report to identify files that fall back to "unknown"."""
    data = DataFolder(spark, data_dir, settings)
    return resolve_sample_names(
        first_sample_calls(data.records, settings),
        canonical_consequences(data.table("consequences")),
    )


def vcf_sites_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the cohort's filtered variants as a sites-only VCF for downstream tools, and return its data lines."""
    sites = materialize(
        format_site_lines(DataFolder(spark, data_dir, settings).deleterious())
    )
    write_sites_vcf(sites, resolve_output_path(spark, output, "sites.vcf"))
    return sites


def report_findings(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate report rows into one finding per biospecimen and variant."""
    return findings.aggregate_findings(
        DataFolder(spark, data_dir, settings).deleterious()
    )


def top_findings_per_sample(
    spark: SparkSession,
    data_dir: str,
    length: int = 10,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each biospecimen's highest-priority findings for analyst review."""
    return findings.get_top_findings(report_findings(spark, data_dir, settings), length)


def study_findings_rollup(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up findings by study and impact, with subtotals and a grand total."""
    data = DataFolder(spark, data_dir, settings)
    return findings.build_study_rollup(
        findings.aggregate_findings(data.deleterious()), data.biospecimens
    )


def condition_carriers(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the cohort's carriers and variants for each disease listed in ClinVar or HGMD."""
    return findings.count_by_disease(
        DataFolder(spark, data_dir, settings).deleterious()
    )


def recessive_candidates(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find genes with two hits in the same biospecimen, as required for recessive disease."""
    return findings.find_two_hit_genes(
        DataFolder(spark, data_dir, settings).deleterious()
    )


def approx_frequent_variants(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.002,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find the most frequently reported variants as blocklist candidates."""
    return findings.find_frequent_variants(
        DataFolder(spark, data_dir, settings).deleterious(), min_share
    )


def greedy_gene_list(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    length: int = 15,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write a gene list that greedily maximizes coverage of affected individuals; return each gene's marginal gain."""
    data = DataFolder(spark, data_dir, settings)
    selected_genes = findings.select_covering_genes(
        data.deleterious(), data.biospecimens, length
    )
    text = "".join(f"{gene.symbol}\n" for gene in selected_genes.take(length))
    Location(spark, resolve_output_path(spark, output, "genes.txt")).write_text(text)
    return selected_genes
