"""Aggregate filtered rows into findings, rankings and counts for reporting.

A *finding* is one deleterious variant in one biospecimen, deduplicated across files and annotation rows.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    lag,
    lit,
    row_number,
    sort_array,
)

from genosieve.functions.annotations import impact_name, impact_rank
from genosieve.functions.text import concat_distinct
from genosieve.operators.annotation import is_known
from genosieve.operators.joins import skew_join
from genosieve.schema import VARIANT_KEY
from genosieve.storage.working import checkpoint


def aggregate_findings(deleterious: DataFrame) -> DataFrame:
    """Return one row per finding with its genes, impact, damage ratio, database IDs, and file and row counts."""
    return (
        deleterious.filter("biospecimen_id IS NOT NULL")
        .groupBy("biospecimen_id", *VARIANT_KEY)
        .agg(
            concat_distinct("symbol").alias("symbols"),
            impact_name(F.min(impact_rank(col("vep_impact")))).alias("worst_impact"),
            F.max("pred_count_ratio_d2t").alias("max_ratio"),
            bool_or(is_known(deleterious)).alias("known"),
            concat_distinct("variation_id").alias("variation_ids"),
            concat_distinct("hgmd_id").alias("hgmd_ids"),
            count_distinct("file_id").alias("file_count"),
            count("*").alias("report_rows"),
        )
    )


def get_finding_carriers(deleterious: DataFrame) -> DataFrame:
    """Return the findings with at least one copy of the alternate allele, which excludes uncalled genotypes."""
    findings = deleterious.filter("biospecimen_id IS NOT NULL").groupBy(
        "biospecimen_id", *VARIANT_KEY
    )
    return (
        findings.agg(F.max("copies").alias("copies"))
        .filter("copies > 0")
        .drop("copies")
    )


def get_top_findings(findings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` findings per biospecimen by `priority`: known first, then by impact, then by damage ratio.

    Spark limits each task to `top_n` rows per biospecimen before the shuffle, so large biospecimens do not cause skew.
    """
    priority_window = Window.partitionBy("biospecimen_id").orderBy(
        desc("known"),
        impact_rank(col("worst_impact")).asc_nulls_last(),
        desc_nulls_last("max_ratio"),
        *VARIANT_KEY,
    )
    ranked = findings.withColumn("priority", row_number().over(priority_window)).filter(
        col("priority") <= top_n
    )
    return ranked.selectExpr(
        "biospecimen_id",
        "priority",
        *VARIANT_KEY,
        "symbols",
        "known",
        "worst_impact",
        "max_ratio",
    )


def build_study_rollup(findings: DataFrame, biospecimens: DataFrame) -> DataFrame:
    """Count findings, biospecimens and variants by study and impact, with subtotals and a grand total marked "ALL".

    A cube with two distinct counts would shuffle up to eight rows per finding. Instead, each group is pre-aggregated
    to one row per entity (biospecimen or variant). Subtotals count each entity only in its first group.
    """
    # Put `start` first so the window sorts resolve nearly every comparison on a single numeric column.
    group_cols = ["study_id", "worst_impact"]
    entity_cols = ["start", "chromosome", "reference", "alternate", "biospecimen_id"]
    studies = biospecimens.select("biospecimen_id", "study_id")
    entity_counts = (
        skew_join(findings, studies, ["biospecimen_id"], "left")
        .fillna("unknown", group_cols)
        .groupingSets(
            [[*group_cols, "biospecimen_id"], [*group_cols, *VARIANT_KEY]],
            *group_cols,
            *entity_cols,
        )
        # Count findings only in the biospecimen grouping set to avoid double counting.
        .agg(
            expr("if(grouping(biospecimen_id) = 0, count(*), 0) AS findings"),
            expr(
                "if(grouping(biospecimen_id) = 0, count_if(known), 0) AS known_findings"
            ),
        )
    )
    # Each window partition has only one row per group, regardless of how many findings the entity has.
    lag_cols = {
        f"previous_{name}": lag(name).over(
            Window.partitionBy(*entity_cols).orderBy(name)
        )
        for name in group_cols
    }
    levels_expr = """stack(4, 'study_impact', study_id, worst_impact, true,
                         'study', study_id, 'ALL', study_id IS DISTINCT FROM previous_study_id,
                         'impact', 'ALL', worst_impact, worst_impact IS DISTINCT FROM previous_worst_impact,
                         'total', 'ALL', 'ALL', previous_study_id IS NULL)
                AS (group_level, study_id, worst_impact, is_first)"""
    return (
        entity_counts.withColumns(lag_cols)
        .selectExpr(levels_expr, *entity_cols, "findings", "known_findings")
        .groupBy("group_level", *group_cols)
        .agg(
            F.sum("findings").alias("findings"),
            F.sum("known_findings").alias("known_findings"),
            expr("count(biospecimen_id) FILTER (WHERE is_first) AS samples"),
            expr(
                f"count({', '.join(VARIANT_KEY)}) FILTER (WHERE is_first) AS variants"
            ),
        )
    )


def count_by_disease(deleterious: DataFrame) -> DataFrame:
    """Count distinct biospecimens and variants per HGMD or ClinVar disease, and report which `sources` list it."""
    # Index 0 is the HGMD phenotype; the remaining elements are ClinVar conditions.
    disease_names = deleterious.filter(
        "phen IS NOT NULL OR conditions IS NOT NULL"
    ).selectExpr(
        "biospecimen_id",
        *VARIANT_KEY,
        "posexplode(concat(array(phen), coalesce(conditions, array()))) AS (place, name)",
    )
    normalized_name = expr("lower(trim(TRAILING ' ?' FROM ltrim(name)))")
    sources_expr = "CASE WHEN max(place) = 0 THEN 'hgmd' WHEN min(place) > 0 THEN 'clinvar' ELSE 'both' END AS sources"
    return (
        disease_names.withColumn("disease", normalized_name)
        .filter("disease NOT IN ('', 'not provided')")
        .groupBy("disease")
        .agg(
            count_distinct("biospecimen_id").alias("samples"),
            count_distinct(*VARIANT_KEY).alias("variants"),
            expr(sources_expr),
        )
    )


def find_two_hit_genes(deleterious: DataFrame) -> DataFrame:
    """Find the genes in which a biospecimen has a homozygous variant or at least two heterozygous variants."""
    allele_counts = (
        deleterious.filter("biospecimen_id IS NOT NULL AND symbol IS NOT NULL")
        .groupBy("biospecimen_id", "symbol", *VARIANT_KEY)
        .agg(F.max("copies").alias("copies"))
    )
    return (
        allele_counts.groupBy("biospecimen_id", "symbol")
        .agg(
            expr("count_if(copies = 2) AS homozygous_variants"),
            expr("count_if(copies = 1) AS heterozygous_variants"),
        )
        .filter("homozygous_variants > 0 OR heterozygous_variants > 1")
        .selectExpr(
            "*",
            "if(homozygous_variants > 0, 'homozygous', 'two_heterozygous') AS pattern",
        )
    )


def find_frequent_variants(
    deleterious: DataFrame, min_row_fraction: float = 0.002
) -> DataFrame:
    """Find the variants that account for at least `min_row_fraction` of all rows.

    Partial aggregation already combines these hot keys before the shuffle, so exact counts cost no more than a sketch.
    """
    counts = checkpoint(
        deleterious.groupBy(*VARIANT_KEY).agg(count("*").alias("report_rows"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("report_rows")).scalar()
    )
    return with_total.filter(col("report_rows") / col("total_rows") >= min_row_fraction)


def select_covering_genes(
    deleterious: DataFrame, biospecimens: DataFrame, max_genes: int = 15
) -> DataFrame:
    """Select up to `max_genes` genes by greedy set cover over affected samples with high-impact findings.

    Samples with the same gene set are aggregated into one weighted row, whose size is bounded by the number of genes.
    Each iteration runs one aggregation and collects only the gene that covers the most remaining samples.
    """
    high_impact = deleterious.filter("vep_impact = 'HIGH' AND symbol IS NOT NULL")
    gene_sets = high_impact.groupBy("biospecimen_id").agg(
        sort_array(collect_set("symbol")).alias("symbols")
    )
    affected = gene_sets.join(
        biospecimens.filter("affected"), "biospecimen_id", "left_semi"
    )
    profiles = checkpoint(affected.groupBy("symbols").agg(count("*").alias("people")))

    spark = deleterious.sparkSession
    selected = []
    total = 0
    while len(selected) < max_genes:
        best = spark.sql(
            """SELECT symbol, sum(people) AS people
               FROM (SELECT explode(symbols) AS symbol, people FROM {profiles}
                     WHERE NOT arrays_overlap(symbols, :chosen))
               GROUP BY symbol ORDER BY people DESC, symbol LIMIT 1""",
            args={"chosen": array(*(lit(gene["symbol"]) for gene in selected))},
            profiles=profiles,
        ).first()
        if best is None:
            break
        total += best.people
        selected.append(
            dict(
                pick_no=len(selected) + 1,
                symbol=best.symbol,
                newly_covered=best.people,
                total_covered=total,
            )
        )
    schema = pa.schema(
        dict(
            pick_no=pa.int32(),
            symbol=pa.string(),
            newly_covered=pa.int64(),
            total_covered=pa.int64(),
        )
    )
    return spark.createDataFrame(pa.Table.from_pylist(selected, schema))
