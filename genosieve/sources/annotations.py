"""Read the four annotation sources and filter them before they are combined."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, fields, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.types import StringType

from genosieve.errors import InputError
from genosieve.functions.annotations import (
    first_gene,
    is_canonical,
    is_disease_causing,
    is_pathogenic,
)
from genosieve.operators.joins import skew_join
from genosieve.operators.literals import collect_distinct_if_small, is_one_of
from genosieve.schema import CONSEQUENCE_COLUMNS, VARIANT_KEY, require_columns
from genosieve.session import run_concurrently
from genosieve.settings import KNOWN_SOURCES
from genosieve.sources.tables import read_table

REQUIRED_COLUMNS = {
    "consequences": (*VARIANT_KEY, *CONSEQUENCE_COLUMNS, "original_canonical"),
    "dbnsfp": (
        *VARIANT_KEY,
        "damage_pred_count",
        "twinsuk_af",
        "alspac_af",
        "uk10k_af",
    ),
    "clinvar": (*VARIANT_KEY, "name", "clin_sig", "conditions"),
    "hgmd": (*VARIANT_KEY, "id", "variant_class", "phen"),
}

# Maximum number of genes or chromosomes to inline as literals in a filter.
MAX_LITERALS = 2000
# Longer gene lists span nearly every chromosome, so filtering by chromosome would not help.
SMALL_GENE_LIST_THRESHOLD = 50


@dataclass(frozen=True)
class AnnotationSources:
    """Transcript consequences, damage predictions and optional known-variant databases."""

    consequences: DataFrame
    dbnsfp: DataFrame
    clinvar: DataFrame | None = None
    hgmd: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        """Return the available sources, keyed by name."""
        sources = {source.name: getattr(self, source.name) for source in fields(self)}
        return {name: df for name, df in sources.items() if df is not None}

    def map(
        self, transform: Callable[[str, DataFrame], DataFrame]
    ) -> "AnnotationSources":
        """Apply `transform(name, df)` to every available source."""
        return AnnotationSources(
            **{name: transform(name, df) for name, df in self.tables().items()}
        )

    def with_known_sources(self, names: Sequence[str]) -> "AnnotationSources":
        """Drop known-variant databases not in `names`. Raise `InputError` if a requested one is missing."""
        missing = [name for name in names if getattr(self, name) is None]
        if missing:
            raise InputError(
                f"known-variant source(s) asked for but not given: {', '.join(missing)}"
            )
        return replace(
            self, **{name: None for name in KNOWN_SOURCES if name not in names}
        )

    def usable(self) -> "AnnotationSources":
        """Keep the rows used for variant filtering: canonical consequences, all predictions and pathogenic entries."""
        predicates = {
            "consequences": is_canonical,
            "clinvar": is_pathogenic,
            "hgmd": is_disease_causing,
        }
        return self.map(
            lambda name, df: df.filter(predicates[name]()) if name in predicates else df
        )

    def in_genes(self, genes: DataFrame) -> "AnnotationSources":
        """Keep rows whose gene matches a `symbol` in `genes`, using a scan filter or, for long lists, a semi join.

        Predictions have no gene column. For short lists, they are filtered to the chromosomes containing those genes.
        """
        symbols = collect_distinct_if_small(genes, "symbol", MAX_LITERALS)
        if symbols is None:
            gene_keys = genes.selectExpr("symbol AS _gene")
            return self._by_gene(
                lambda df: skew_join(df, gene_keys, ["_gene"], "left_semi")
            )
        filtered = self._by_gene(lambda df: df.filter(is_one_of("_gene", symbols)))
        if len(symbols) > SMALL_GENE_LIST_THRESHOLD:
            return filtered
        chromosomes = collect_distinct_if_small(
            filtered.consequences.select("chromosome").distinct(),
            "chromosome",
            MAX_LITERALS,
        )
        if chromosomes is None:
            return filtered
        return replace(
            filtered,
            dbnsfp=filtered.dbnsfp.filter(is_one_of("chromosome", chromosomes)),
        )

    def with_list_names(self, gene_lists: DataFrame) -> "AnnotationSources":
        """Keep rows whose gene is in any list, adding the gene as `listed_gene` and its lists as `list_names`."""
        lookup_df = gene_lists.groupBy(col("symbol").alias("_gene")).agg(
            collect_set("list_name").alias("list_names")
        )
        return self._by_gene(
            lambda df: skew_join(df, lookup_df, ["_gene"]).withColumn(
                "listed_gene", col("_gene")
            )
        )

    def _by_gene(
        self, gene_filter: Callable[[DataFrame], DataFrame]
    ) -> "AnnotationSources":
        """Apply `gene_filter` to each source with gene symbols, exposing the symbol as a temporary `_gene` column."""

        def filter_source(name: str, df: DataFrame) -> DataFrame:
            if name == "dbnsfp":
                return df
            validated_df = require_columns(
                df, ["geneinfo" if name == "clinvar" else "symbol"], name
            )
            gene = first_gene("geneinfo") if name == "clinvar" else col("symbol")
            return gene_filter(validated_df.withColumn("_gene", gene)).drop("_gene")

        return self.map(filter_source)


@dataclass(frozen=True)
class AnnotationPaths:
    """Annotation source paths. `formats` overrides `table_format` per source name."""

    consequences: str | None
    dbnsfp: str | None
    clinvar: str | None = None
    hgmd: str | None = None
    table_format: str = "parquet"
    formats: dict[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, known_sources: Sequence[str] = KNOWN_SOURCES
    ) -> AnnotationSources:
        """Read the required sources concurrently, skipping known-variant databases not in `known_sources`."""

        def read_source(name: str) -> DataFrame:
            table_format = self.formats.get(name, self.table_format)
            df = read_table(
                spark, name, getattr(self, name), table_format, REQUIRED_COLUMNS[name]
            )
            # Spark infers a numeric type if a table is partitioned by chromosome and has no partition such as X.
            is_string = df.schema["chromosome"].dataType == StringType()
            return (
                df
                if is_string
                else df.withColumn("chromosome", expr("string(chromosome)"))
            )

        names = ("consequences", "dbnsfp", *known_sources)
        source_dfs = run_concurrently(
            spark, *(partial(read_source, name) for name in names)
        )
        return AnnotationSources(**dict(zip(names, source_dfs)))
