"""Access to a cohort's tables, stored in a single directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from genosieve.analyses.known_variants import get_known_entries
from genosieve.operators.annotation import Annotation, build_annotation
from genosieve.operators.calls import carried_calls, sequenced_samples
from genosieve.operators.filtering import filter_variants
from genosieve.session import run_concurrently
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.sources.annotations import (
    REQUIRED_COLUMNS,
    AnnotationPaths,
    AnnotationSources,
)
from genosieve.sources.gene_lists import (
    parse_gene_symbols,
    parse_named_gene_lists,
    read_gene_list,
)
from genosieve.sources.tables import read_table


class DataFolder:
    """Lazily reads tables from `<path>/<table>.<format>` and provides transformations shared by most plans."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: FilterSettings = DEFAULT_SETTINGS,
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.settings = settings
        self.table_format = table_format

    def table_path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.path}/{name}.{self.table_format}"

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return read_table(
            self.spark,
            name,
            self.table_path(name),
            self.table_format,
            REQUIRED_COLUMNS.get(name, ()),
        )

    @property
    def annotation_paths(self) -> AnnotationPaths:
        """The paths of the four annotation sources."""
        return AnnotationPaths(
            *map(self.table_path, REQUIRED_COLUMNS), table_format=self.table_format
        )

    @cached_property
    def records(self) -> DataFrame:
        """The records of previously loaded VCF files."""
        return self.table("vcf_records")

    @cached_property
    def lines(self) -> DataFrame:
        """The raw lines of newly delivered VCF files."""
        return self.table("vcf_lines")

    @cached_property
    def deliveries(self) -> DataFrame:
        """The delivery log, one row per file."""
        return self.table("vcf_files")

    @cached_property
    def biospecimens(self) -> DataFrame:
        """The sample sheet."""
        return self.table("biospecimens")

    @cached_property
    def sources(self) -> AnnotationSources:
        """The annotation sources required by the settings."""
        return self.annotation_paths.read(self.spark, self.settings.known_sources)

    def gene_list(self, list_name: str) -> DataFrame:
        """Return the gene symbols in a stored gene list."""
        return parse_gene_symbols(
            self.table("gene_lists").filter(col("list_name") == list_name)
        )

    def chosen_genes(self, list_name: str | None, path: str | None) -> DataFrame | None:
        """Return gene symbols from `path` if given, otherwise from the stored list, or None if neither is given."""
        if path is not None:
            return read_gene_list(self.spark, path)
        return None if list_name is None else self.gene_list(list_name)

    def gene_lists(self) -> DataFrame:
        """Return the gene symbols in all stored gene lists, keyed by `list_name`."""
        return parse_named_gene_lists(self.table("gene_lists"))

    def annotation(self) -> Annotation:
        """Build the combined annotation from the sources."""
        return build_annotation(self.sources)

    def known(self) -> DataFrame:
        """Return the pathogenic entries from ClinVar and HGMD."""
        return get_known_entries(self.table("clinvar"), self.table("hgmd"))

    def sequenced(self) -> DataFrame:
        """Return the biospecimens that have their own VCF records."""
        return sequenced_samples(self.records)

    def carried(self) -> DataFrame:
        """Return the variants carried by each loaded file's biospecimen."""
        return carried_calls(self.records, self.settings)

    def deleterious(self, genes: DataFrame | None = None) -> DataFrame:
        """Return the deleterious variants in the loaded files, optionally restricted to `genes`."""
        records, sources = run_concurrently(
            self.spark, lambda: self.records, lambda: self.sources
        )
        return filter_variants(records, sources, self.settings, genes)
