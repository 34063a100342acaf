"""Proximity to known pathogenic variants, by genomic position and protein residue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_distinct, expr

from genosieve.functions.annotations import is_canonical
from genosieve.operators.joins import skew_join
from genosieve.operators.ordered import (
    max_before,
    min_after,
    position_block,
    sum_before,
    with_running_aggregates,
)
from genosieve.schema import VARIANT_KEY
from genosieve.storage.working import materialize

# Matches a single amino acid substitution, such as p.Ala41Thr. Excludes stop-gain (Ter) changes.
MISSENSE_PATTERN = r"\Ap[.][A-Z][a-z]{2}[0-9]+(?!Ter)[A-Z][a-z]{2}\z"


def find_nearest_known_variants(
    variants: DataFrame, known: DataFrame, radius: int = 1000
) -> DataFrame:
    """For each variant not in `known`, find the nearest known position and count those within `radius`.

    A single sweep-line pass per chromosome computes both without a range join. Each known position emits a +1 event
    at the start of its interval and a -1 event just past the end.
    """
    flagged = variants.selectExpr(*VARIANT_KEY, "false AS known").union(
        known.selectExpr(*VARIANT_KEY, "true AS known")
    )
    sites = materialize(
        flagged.groupBy(*VARIANT_KEY).agg(bool_or("known").alias("known"))
    )
    events_expr = f"""inline(array(
        struct(start - {radius} AS start, 1 AS step, CAST(NULL AS BIGINT) AS known_start),
        struct(start AS start, 0 AS step, start AS known_start),
        struct(start + {radius + 1} AS start, -1 AS step, CAST(NULL AS BIGINT) AS known_start)))"""
    known_positions = sites.filter("known").select("chromosome", "start").distinct()
    events = known_positions.selectExpr(
        "chromosome", events_expr, "false AS is_variant"
    ).unionByName(
        sites.filter("NOT known").selectExpr(*VARIANT_KEY, "true AS is_variant"),
        allowMissingColumns=True,
    )
    running_aggregates = with_running_aggregates(
        events,
        ["chromosome"],
        ["start", "is_variant"],
        position_block("start"),
        known_nearby=sum_before(col("step")),
        below=max_before(col("known_start")),
        above=min_after(col("known_start")),
    )
    nearest_start = expr(
        "if(below IS NULL OR above - start < start - below, above, below)"
    )
    with_nearest = running_aggregates.filter("is_variant").withColumn(
        "nearest_start", nearest_start
    )
    return with_nearest.selectExpr(
        *VARIANT_KEY,
        "nearest_start",
        "abs(nearest_start - start) AS distance",
        "known_nearby",
    )


def find_residue_support(consequences: DataFrame, known: DataFrame) -> DataFrame:
    """Find missense annotations with other known variants at the same residue, counted in `supporters`.

    `same_change` is true if any of them causes the same substitution. To avoid a self-join, known variants are counted
    per residue and per substitution, and each variant's own contribution is subtracted.
    """
    residue_key = ["ensembl_transcript_id", "residue"]
    change_key = ["ensembl_transcript_id", "hgvsp"]
    missense = (
        consequences.filter(
            is_canonical()
            & col("ensembl_transcript_id").isNotNull()
            & col("hgvsp").rlike(MISSENSE_PATTERN)
        )
        .selectExpr(
            *VARIANT_KEY, *change_key, "left(hgvsp, length(hgvsp) - 3) AS residue"
        )
        .distinct()
    )
    flagged = materialize(
        skew_join(
            missense,
            known.selectExpr(*VARIANT_KEY, "1 AS own").distinct(),
            VARIANT_KEY,
            "left",
        )
    )
    known_missense = flagged.filter("own = 1")
    residue_counts = known_missense.groupBy(*residue_key).agg(
        count_distinct(*VARIANT_KEY).alias("at_residue")
    )
    change_counts = known_missense.groupBy(*change_key).agg(
        count("*").alias("with_change")
    )
    with_counts = skew_join(
        skew_join(flagged, residue_counts, residue_key),
        change_counts,
        change_key,
        "left",
    )
    return with_counts.selectExpr(
        *VARIANT_KEY,
        *change_key,
        "at_residue - coalesce(own, 0) AS supporters",
        "coalesce(with_change, 0) > coalesce(own, 0) AS same_change",
    ).filter("supporters > 0")
