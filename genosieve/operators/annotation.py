"""Join the annotation sources into one table keyed by variant.

The sources are joined with each other first, so the calls are joined only once. Calls are by far the larger side, and
the only one with hot keys.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, xxhash64

from genosieve.functions.annotations import (
    damage_ratio,
    is_canonical,
    is_disease_causing,
    is_pathogenic,
)
from genosieve.functions.variants import has_complete_variant_key, variant_hash
from genosieve.operators.joins import broadcast_join, skew_join
from genosieve.operators.pairs import block_join
from genosieve.operators.screens import VariantScreen
from genosieve.operators.sizes import (
    estimated_bytes,
    fits_broadcast,
    is_broadcast_by_spark,
)
from genosieve.schema import (
    CLINVAR_COLUMNS,
    CONSEQUENCE_COLUMNS,
    DAMAGE_COLUMNS,
    HGMD_COLUMNS,
    VARIANT_KEY,
)
from genosieve.sources.annotations import REQUIRED_COLUMNS, AnnotationSources
from genosieve.storage.working import materialize

KNOWN_ID_COLUMNS = ("variation_id", "hgmd_id")
# Sources below this total size on storage are joined directly. Scanning them first would cost more than it saves.
SMALL_SOURCE_BYTES = 16 << 20
# A variant whose join produces more rows than this is a hot key and is split across tasks.
HOT_KEY_ROWS = 250_000
# Pruning the sources to the called variants is worthwhile once they are this many times larger than the calls.
SCREENING_RATIO = 10

# Position comes first so that a sort-merge join resolves nearly every comparison on a single numeric column.
_JOIN_KEY = ["start", "chromosome", "reference", "alternate"]
_MAX_PARTITIONS = 1 << 24


@dataclass(frozen=True)
class Annotation:
    """The joined annotations and screens used by the variant filter.

    Attributes:
        rows: one row per combination of a variant's canonical consequence, prediction and pathogenic entries.
        known: a screen for variants that a database lists as pathogenic; None if no database is in use.
        scope: a screen for the variants in `rows`; set when there are few of them, such as for a gene list.
        is_small: whether `rows` was measured and is small enough to broadcast.
    """

    rows: DataFrame
    known: VariantScreen | None = None
    scope: VariantScreen | None = None
    is_small: bool = False

    @classmethod
    def stored(cls, rows: DataFrame) -> "Annotation":
        """Build an annotation from previously joined rows read from a table."""
        has_ids = any(name in rows.columns for name in KNOWN_ID_COLUMNS)
        known = VariantScreen.of(rows.filter(is_known(rows))) if has_ids else None
        return cls(rows, known, is_small=fits_broadcast(rows))

    def with_stored_screens(self) -> "Annotation":
        """Return a copy with its screens precomputed for reuse across batches."""
        return replace(
            self,
            known=self.known and self.known.stored(),
            scope=self.scope and self.scope.stored(),
        )


def is_known(rows: DataFrame) -> Column:
    """Return whether an annotated row has an entry ID from any database in use."""
    return expr(
        " OR ".join(
            f"{name} IS NOT NULL" for name in KNOWN_ID_COLUMNS if name in rows.columns
        )
        or "false"
    )


def canonical_consequences(consequences: DataFrame, *extra: Column | str) -> DataFrame:
    """Select the report columns and any `extra` columns for consequences on canonical transcripts."""
    return consequences.filter(is_canonical()).select(
        *VARIANT_KEY, *CONSEQUENCE_COLUMNS, *extra
    )


def damage_predictions(dbnsfp: DataFrame) -> DataFrame:
    """Select the dbNSFP report columns, including the fraction of predictors that classify each variant as damaging."""
    with_ratio = dbnsfp.withColumn(
        "pred_count_ratio_d2t", damage_ratio("damage_pred_count")
    )
    return with_ratio.selectExpr(*VARIANT_KEY, *DAMAGE_COLUMNS)


def pathogenic_assertions(clinvar: DataFrame, *extra: Column | str) -> DataFrame:
    """Select the report columns and any `extra` columns from ClinVar's pathogenic and likely pathogenic rows."""
    pathogenic = clinvar.filter(is_pathogenic()).withColumnRenamed(
        "name", "variation_id"
    )
    return pathogenic.select(*VARIANT_KEY, *CLINVAR_COLUMNS, *extra)


def disease_mutations(hgmd: DataFrame, *extra: Column | str) -> DataFrame:
    """Select the report columns and any `extra` columns from HGMD's disease-causing rows."""
    disease_causing = hgmd.filter(is_disease_causing()).withColumnRenamed(
        "id", "hgmd_id"
    )
    return disease_causing.select(*VARIANT_KEY, *HGMD_COLUMNS, *extra)


def join_annotation_sources(sources: AnnotationSources) -> DataFrame:
    """Join the usable rows of all sources. Duplicate variant keys fan out so that no evidence is lost."""
    if _estimate_source_bytes(sources) < SMALL_SOURCE_BYTES:
        return _left_join_all(_prepare_join_inputs(sources))
    return skew_join_annotation_sources(sources)


def skew_join_annotation_sources(
    sources: AnnotationSources, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Join the sources like `join_annotation_sources`, first counting rows to detect hot keys with a large fan-out.

    Hot keys use a block join, regardless of which source has the duplicates. All other keys share one shuffle per source.
    """
    inputs = _prepare_join_inputs(sources)
    keys = (
        df.select(variant_hash().alias("key"), lit(i).alias("part"))
        for i, df in enumerate(inputs)
    )
    fan_out_expr = " * ".join(
        f"greatest(count_if(part = {i}), 1D)" for i in range(len(inputs))
    )
    rows_per_key = (
        reduce(DataFrame.union, keys)
        .groupBy("key")
        .agg(expr(fan_out_expr).alias("rows"))
    )
    hot_keys = materialize(rows_per_key.filter(col("rows") > hot_rows))
    if hot_keys.isEmpty():
        return _left_join_all(inputs)
    screen = VariantScreen.of_hashes(hot_keys, col("key")).stored()
    flagged = [screen.mark(df, "_hot") for df in inputs]
    hot_joined = reduce(
        _left_join_in_blocks, (df.filter("_hot").drop("_hot") for df in flagged)
    )
    return _left_join_all(
        [df.filter("NOT _hot").drop("_hot") for df in flagged]
    ).unionByName(hot_joined)


def prune_sources_to_calls(
    sources: AnnotationSources, calls: DataFrame
) -> AnnotationSources:
    """Prefilter the sources to the called variants to reduce shuffle size, if they are much larger than the calls."""
    source_bytes = _estimate_source_bytes(sources)
    if (
        calls.isStreaming
        or source_bytes < SMALL_SOURCE_BYTES
        or source_bytes < SCREENING_RATIO * estimated_bytes(calls)
    ):
        return sources
    screen = VariantScreen.of(calls).stored()
    return sources.map(lambda _, source: screen.apply(source))


def _estimate_source_bytes(sources: AnnotationSources) -> int:
    return sum(map(estimated_bytes, sources.tables().values()))


def _prepare_join_inputs(sources: AnnotationSources) -> list[DataFrame]:
    consequences = canonical_consequences(sources.consequences).filter(
        has_complete_variant_key()
    )
    return [
        consequences,
        damage_predictions(sources.dbnsfp),
        *_database_entries(sources),
    ]


def _left_join_all(inputs: list[DataFrame]) -> DataFrame:
    """Left join the inputs on the variant key. The joins share one partitioning, so no input is shuffled twice."""
    return reduce(lambda rows, part: rows.join(part, _JOIN_KEY, "left"), inputs)


def _left_join_in_blocks(rows: DataFrame, part: DataFrame) -> DataFrame:
    rows, part = materialize(rows), materialize(part)
    unmatched = skew_join(
        rows, part.select(*_JOIN_KEY).distinct(), _JOIN_KEY, "left_anti"
    )
    return block_join(rows, part, _JOIN_KEY).unionByName(
        unmatched, allowMissingColumns=True
    )


def known_screen(sources: AnnotationSources) -> VariantScreen | None:
    """Return a screen for the pathogenic variants in ClinVar and HGMD, or None if neither database is in use."""
    variants = [
        entries.selectExpr(*VARIANT_KEY) for entries in _database_entries(sources)
    ]
    return VariantScreen.of(reduce(DataFrame.union, variants)) if variants else None


def _consequences_with_predictions(sources: AnnotationSources) -> DataFrame:
    consequences = canonical_consequences(sources.consequences).filter(
        has_complete_variant_key()
    )
    return consequences.join(damage_predictions(sources.dbnsfp), _JOIN_KEY, "left")


def _database_entries(sources: AnnotationSources, *extra: Column) -> list[DataFrame]:
    databases = (
        (pathogenic_assertions, sources.clinvar),
        (disease_mutations, sources.hgmd),
    )
    return [
        select_entries(database, *extra)
        for select_entries, database in databases
        if database is not None
    ]


def build_annotation(sources: AnnotationSources) -> Annotation:
    """Build an annotation from the joined sources and their known-variant screen."""
    return Annotation(join_annotation_sources(sources), known_screen(sources))


def build_annotation_for_genes(
    sources: AnnotationSources, genes: DataFrame | None
) -> Annotation:
    """Build an annotation restricted to `genes`, or for all genes if `genes` is None.

    Unless the sources are already broadcastable, the filtered annotation is materialised once. It is nearly always
    small enough to broadcast, which avoids shuffling the calls. Predictions have no gene column, so they are filtered
    with a variant screen instead.
    """
    if genes is None:
        return build_annotation(sources)
    filtered = sources.in_genes(genes)
    if are_broadcastable(sources):
        return replace(
            build_annotation(filtered),
            scope=VariantScreen.of(filtered.usable().consequences),
        )
    consequences = materialize(filtered.usable().consequences)
    scope = VariantScreen.of(consequences)
    dbnsfp = materialize(
        scope.apply(filtered.dbnsfp.select(*REQUIRED_COLUMNS["dbnsfp"]))
    )
    rows = materialize(
        join_annotation_sources(
            replace(filtered, consequences=consequences, dbnsfp=dbnsfp)
        )
    )
    return replace(Annotation.stored(rows), scope=scope)


def are_broadcastable(sources: AnnotationSources) -> bool:
    """Return whether every source is small enough for Spark to auto-broadcast, such as an extract for one gene list."""
    return all(map(is_broadcast_by_spark, sources.tables().values()))


def annotate_directly(calls: DataFrame, sources: AnnotationSources) -> DataFrame:
    """Join the calls with each source in turn. No shuffle is needed if `are_broadcastable(sources)` is true."""
    consequences, *other_inputs = _prepare_join_inputs(sources)
    # This coalesce merges no partitions. It splits whole-stage codegen, which would otherwise generate a method too
    # long for the JVM to compile.
    matched = calls.join(consequences, _JOIN_KEY).coalesce(_MAX_PARTITIONS)
    return _left_join_all([matched, *other_inputs])


def build_annotation_for_gene_lists(
    sources: AnnotationSources, gene_lists: DataFrame
) -> Annotation:
    """Build one annotation for multiple gene lists, deferring per-list row expansion to `explode_by_gene_list`.

    A row applies to the lists that contain its gene. Those list names are left out to avoid shuffling them. If the
    row's database entry is for another gene, `only_in` restricts it to lists that also contain that gene. The
    consequence also gets a row without an entry, where `not_in` excludes the lists that include any entry for its
    variant. Null in either column means no restriction.
    """
    tagged = sources.with_list_names(gene_lists)
    constraints = {
        "only_in": expr(
            "if(listed_gene != symbol, nvl(array_intersect(only_in, with_entry), with_entry), only_in)"
        ),
        "not_in": expr("coalesce(array_union(not_in, with_any), not_in, with_any)"),
    }
    rows = _consequences_with_predictions(tagged).withColumns(
        dict.fromkeys(constraints, lit(None).cast("array<string>"))
    )
    for entries in _database_entries(
        tagged, col("listed_gene"), col("list_names").alias("with_entry")
    ):
        per_list = entries.selectExpr(
            *VARIANT_KEY, "listed_gene", "explode(with_entry) AS list_name"
        )
        placeholders = per_list.groupBy(*VARIANT_KEY).agg(
            collect_set("list_name").alias("with_any"),
            collect_set("listed_gene").alias("entry_genes"),
        )
        candidates = entries.unionByName(placeholders, allowMissingColumns=True)
        # Drop the no-entry placeholder if the consequence's own gene has an entry, as it would apply to no list.
        joined = rows.join(candidates, _JOIN_KEY, "left").filter(
            "array_contains(entry_genes, symbol) IS NOT TRUE"
        )
        rows = joined.withColumns(constraints).drop(
            "listed_gene", "with_entry", "with_any", "entry_genes"
        )
    return Annotation(rows, known_screen(sources))


def explode_by_gene_list(rows: DataFrame, gene_lists: DataFrame) -> DataFrame:
    """Expand each row annotated by `build_annotation_for_gene_lists` into one row per applicable `list_name`.

    Gene lists are manually curated and do not grow with the calls or annotations, so they are nearly always broadcast.
    """
    join_fn = broadcast_join if fits_broadcast(gene_lists) else skew_join
    # Use a numeric join key: with a string key, even a tiny broadcast allocates a full memory page (up to 64 MB).
    join_key = xxhash64("symbol").alias("gene_hash")
    lookup = (
        gene_lists.dropna()
        .groupBy("list_name", join_key)
        .agg(collect_set("symbol").alias("genes"))
    )
    matched = join_fn(rows.select("*", join_key), lookup, ["gene_hash"]).filter(
        "array_contains(genes, symbol)"
    )
    applies_to_list = "array_contains(only_in, list_name) IS NOT FALSE AND array_contains(not_in, list_name) IS NOT TRUE"
    return matched.filter(applies_to_list).drop(
        "gene_hash", "genes", "only_in", "not_in"
    )
