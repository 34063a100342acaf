"""Points-based classification of findings, from benign to pathogenic.

Applies the ACMG/AMP criteria (Richards et al., 2015) that can be evaluated from these tables, using the point
scale of Tavtigian et al. (2020). The classification prioritizes findings for an analyst; it is not a diagnosis.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, expr, greatest

from genosieve.analyses.families import (
    is_de_novo,
    parental_origin,
    analyze_segregation,
    extract_trio_calls,
)
from genosieve.analyses.findings import get_finding_carriers
from genosieve.analyses.known_variants import (
    COHORT_FREQUENCIES,
    get_benign_variants,
    get_known_entries,
)
from genosieve.analyses.proximity import find_residue_support
from genosieve.functions.annotations import impact_name, impact_rank
from genosieve.functions.statistics import finite
from genosieve.functions.text import concat_distinct
from genosieve.functions.variants import variant_hash
from genosieve.operators.annotation import build_annotation
from genosieve.operators.calls import sequenced_samples
from genosieve.operators.filtering import filter_variants, is_rare
from genosieve.operators.joins import skew_join
from genosieve.schema import VARIANT_KEY
from genosieve.session import run_concurrently
from genosieve.settings import DEFAULT_SETTINGS, KNOWN_SOURCES, FilterSettings
from genosieve.sources.annotations import AnnotationSources
from genosieve.storage.working import materialize

FINDING_KEY = ("biospecimen_id", *VARIANT_KEY)

_VARIANT_SCHEMA = "chromosome string, start long, reference string, alternate string"
_DATABASE_SCHEMAS = {
    "clinvar": f"{_VARIANT_SCHEMA}, name string, clin_sig array<string>, conditions array<string>, geneinfo string",
    "hgmd": f"{_VARIANT_SCHEMA}, id string, variant_class string, phen string, symbol string",
}


@dataclass(frozen=True)
class Criterion:
    """An evidence criterion: its code, its points, and a SQL predicate on the output of `gather_evidence`."""

    code: str
    points: int
    test: str


CRITERIA = (
    Criterion("PVS1", 8, "worst_impact = 'HIGH'"),
    Criterion("PS1", 4, "same_change"),
    Criterion("PS2", 4, "de_novo AND affected"),
    Criterion("PM2", 1, "rare AND max_frequency < 0.01"),
    Criterion("PM3", 2, "in_trans AND affected"),
    Criterion("PM5", 2, "NOT same_change"),
    Criterion("PP1", 1, "segregates AND affected_carriers > 1"),
    Criterion("PP3", 1, "max_ratio >= 0.75 AND worst_impact IS DISTINCT FROM 'HIGH'"),
    Criterion("PP5_ClinVar", 4, "in_clinvar"),
    Criterion(
        "PP5_undisputed",
        1,
        "in_clinvar AND called_benign IS NULL AND max_frequency < 0.01",
    ),
    Criterion("PP5_HGMD", 2, "in_hgmd"),
    Criterion("BA1", -8, "max_frequency >= 0.05"),
    Criterion("BS1", -4, "max_frequency >= 0.01 AND max_frequency < 0.05"),
    Criterion(
        "BS4", -2, "affected_members > 1 AND affected_carriers < affected_members"
    ),
    Criterion("BP4", -1, "max_ratio <= 0.25"),
    Criterion("BP6", -4, "called_benign"),
    Criterion("BP7", -2, "worst_impact IN ('LOW', 'MODIFIER')"),
)

# A frequency of 5% or more is benign regardless of other evidence. A call with zero copies is never pathogenic.
_EVIDENCE_CLASS_SQL = """
    CASE WHEN array_contains(met, 'BA1') OR points <= -7 THEN 'benign'
         WHEN points < 0 THEN 'likely_benign'
         WHEN points < 6 OR copies = 0 THEN 'uncertain'
         WHEN points < 10 THEN 'likely_pathogenic'
         ELSE 'pathogenic'
    END AS evidence_class
"""
_CLINVAR_VERDICT_SQL = """
    CASE WHEN in_clinvar AND called_benign THEN 'conflicting'
         WHEN surely_pathogenic THEN 'pathogenic'
         WHEN in_clinvar THEN 'likely_pathogenic'
         WHEN called_benign THEN 'benign'
    END AS clinvar_verdict
"""


def classify_findings(evidence: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the `criteria` met, total `points` and resulting `evidence_class` for each finding.

    The output also includes the observed `copies` (0 for an uncalled genotype) and the ClinVar classification.
    """
    codes = ", ".join(
        f"if({criterion.test}, '{criterion.code}', NULL)" for criterion in CRITERIA
    )
    points = " + ".join(
        f"if({criterion.test}, {criterion.points}, 0)" for criterion in CRITERIA
    )
    scored = evidence.selectExpr("*", f"array({codes}) AS met", f"{points} AS points")
    output_exprs = (
        "nullif(array_join(met, ','), '') AS criteria",
        "points",
        _EVIDENCE_CLASS_SQL,
        _CLINVAR_VERDICT_SQL,
    )
    return scored.selectExpr(
        *FINDING_KEY, "symbols", "copies", *output_exprs, *extra_columns
    )


def gather_evidence(
    records: DataFrame,
    sources: AnnotationSources,
    biospecimens: DataFrame,
    settings: FilterSettings = DEFAULT_SETTINGS,
    genes: DataFrame | None = None,
) -> DataFrame:
    """Return the columns the criteria need for each finding, optionally limited to `genes`. Unknown values are null.

    A disabled database is treated as empty.
    """
    enabled = sources.with_known_sources(settings.known_sources).tables()
    empty = {
        name: records.sparkSession.createDataFrame([], schema).limit(0)
        for name, schema in _DATABASE_SCHEMAS.items()
    }
    sources, settings = AnnotationSources(**empty | enabled), replace(
        settings, known_sources=KNOWN_SOURCES
    )
    known_entries = get_known_entries(sources.clinvar, sources.hgmd)
    row_evidence, residues = run_concurrently(
        records.sparkSession,
        lambda: materialize(
            _extract_row_evidence(
                filter_variants(records, sources, settings, genes), settings
            )
        ),
        lambda: find_residue_support(sources.consequences, known_entries),
    )
    findings = row_evidence.groupBy(*FINDING_KEY).agg(
        concat_distinct("symbol").alias("symbols"),
        collect_set("ensembl_gene_id").alias("gene_ids"),
        F.max("copies").alias("copies"),
        impact_name(F.min("impact")).alias("worst_impact"),
        F.max("pred_count_ratio_d2t").alias("max_ratio"),
        F.max("frequency").alias("max_frequency"),
        *(
            bool_or(flag).alias(flag)
            for flag in ("rare", "in_clinvar", "surely_pathogenic", "in_hgmd")
        ),
    )
    inheritance = _compute_inheritance_evidence(
        extract_trio_calls(records, biospecimens, settings, build_annotation(sources)),
        row_evidence,
        settings,
    )
    segregation = analyze_segregation(
        get_finding_carriers(row_evidence), biospecimens, sequenced_samples(records)
    )
    residue_support = residues.groupBy(*VARIANT_KEY).agg(
        bool_or("same_change").alias("same_change")
    )
    findings = findings.join(inheritance, list(FINDING_KEY), "left")
    for lookup, join_keys in (
        (
            residue_support.join(
                get_benign_variants(sources.clinvar), list(VARIANT_KEY), "full"
            ),
            VARIANT_KEY,
        ),
        (
            biospecimens.select("biospecimen_id", "family_id", "affected"),
            ["biospecimen_id"],
        ),
        (segregation, ["family_id", *VARIANT_KEY]),
    ):
        findings = skew_join(findings, lookup, join_keys, "left")
    return findings


def _extract_row_evidence(
    deleterious: DataFrame, settings: FilterSettings
) -> DataFrame:
    frequencies = (
        finite(col(name)) for name in ("max_gnomad_topmed", *COHORT_FREQUENCIES)
    )
    return deleterious.filter("biospecimen_id IS NOT NULL").select(
        *(*FINDING_KEY, "symbol", "ensembl_gene_id", "copies", "pred_count_ratio_d2t"),
        impact_rank(col("vep_impact")).alias("impact"),
        is_rare(settings).alias("rare"),
        greatest(*frequencies).alias("frequency"),
        expr("variation_id IS NOT NULL AS in_clinvar"),
        expr(
            "variation_id IS NOT NULL AND array_contains(clin_sig, 'Pathogenic') AS surely_pathogenic"
        ),
        expr("hgmd_id IS NOT NULL AND variant_class = 'DM' AS in_hgmd"),
    )


def _compute_inheritance_evidence(
    calls: DataFrame, row_evidence: DataFrame, settings: FilterSettings
) -> DataFrame:
    """Compute `de_novo` and `in_trans` (another finding in the gene came from the other parent) per trio finding."""
    gene_key = ["biospecimen_id", "symbol"]
    origins = calls.select(
        *FINDING_KEY,
        is_de_novo().alias("de_novo"),
        parental_origin(settings).alias("origin"),
    )
    finding_genes = row_evidence.select(*FINDING_KEY, "symbol").distinct()
    hits = materialize(
        skew_join(origins.distinct(), finding_genes, FINDING_KEY).withColumn(
            "variant", variant_hash()
        )
    )
    other_parent_hits = (
        hits.filter("origin IS NOT NULL")
        .groupBy(
            *gene_key, expr("if(origin = 'paternal', 'maternal', 'paternal') AS origin")
        )
        .agg(F.min("variant").alias("first"), F.max("variant").alias("last"))
    )
    return (
        skew_join(hits, other_parent_hits, [*gene_key, "origin"], "left")
        .groupBy(*FINDING_KEY)
        .agg(
            bool_or("de_novo").alias("de_novo"),
            expr("bool_or(variant != first OR variant != last) AS in_trans"),
        )
    )
