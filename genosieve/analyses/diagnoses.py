"""Diagnostic status per affected individual and diagnostic yield per study, derived from classified findings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    col,
    count,
    explode,
    expr,
    lit,
)

from genosieve.functions.text import concat_distinct
from genosieve.operators.joins import skew_join
from genosieve.storage.working import materialize

# Modes of inheritance for which a single hit in a gene explains a case.
ONE_HIT_MODES = ("dominant", "mitochondrial")

_STATUS_SQL = """
    CASE WHEN has_data IS NULL THEN 'no_data'
         WHEN gene_ids IS NOT NULL THEN 'explained'
         WHEN hits > 0 THEN 'partial'
         ELSE 'unexplained'
    END AS status"""


def classify_cases(
    findings: DataFrame,
    gene_inheritance: DataFrame,
    biospecimens: DataFrame,
    sequenced: DataFrame,
) -> DataFrame:
    """Return `hits`, diagnostic `gene_ids`, `status` and `study_yield` for each affected biospecimen.

    A hit is a pathogenic or likely pathogenic row of `findings` (with `copies` and a `gene_ids` array). A gene
    explains a case if it has a hit and is dominant or mitochondrial, or is recessive and its hits total two or more copies,
    regardless of phase. Yield is the explained fraction of a study's sequenced cases; null study ids form one group.
    """
    hits = materialize(
        findings.filter("evidence_class IN ('pathogenic', 'likely_pathogenic')")
    )
    gene_hits = hits.select(
        "biospecimen_id", "copies", explode("gene_ids").alias("ensembl_gene_id")
    )
    per_gene = gene_hits.groupBy("biospecimen_id", "ensembl_gene_id").agg(
        F.sum("copies").alias("copies")
    )
    is_diagnostic = arrays_overlap("inheritance", lit(list(ONE_HIT_MODES))) | (
        array_contains("inheritance", "recessive") & (col("copies") >= 2)
    )
    diagnostic_genes = skew_join(
        per_gene, gene_inheritance, ["ensembl_gene_id"]
    ).filter(is_diagnostic)

    cases = biospecimens.filter("affected").select("biospecimen_id", "study_id")
    for lookup in (
        sequenced.withColumn("has_data", lit(True)),
        hits.groupBy("biospecimen_id").agg(count("*").alias("hits")),
        diagnostic_genes.groupBy("biospecimen_id").agg(
            concat_distinct("ensembl_gene_id").alias("gene_ids")
        ),
    ):
        cases = cases.join(lookup, "biospecimen_id", "left")
    columns = ("biospecimen_id", "study_id", "hits", "gene_ids")
    # Arrays containing null compare equal, so this join key is null-safe and keeps cases without a study.
    classified = materialize(
        cases.fillna(0, ["hits"]).selectExpr(
            *columns, _STATUS_SQL, "array(study_id) AS study"
        )
    )
    study_yield = expr(
        "try_divide(count_if(status = 'explained'), count_if(status != 'no_data')) AS study_yield"
    )
    return skew_join(
        classified, classified.groupBy("study").agg(study_yield), ["study"]
    ).drop("study")
