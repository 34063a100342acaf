"""Predict ancestry groups from markers using leave-one-family-out naive Bayes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, lit, zeroifnull

from genosieve.models.markers import MarkerPanel
from genosieve.operators.joins import skew_join
from genosieve.operators.pairs import block_join
from genosieve.storage.working import materialize

# Weight, in chromosomes, of the prior that shrinks each group's allele frequencies towards the cohort's.
PRIOR_CHROMOSOMES = 10


def assign_ancestry(panel: MarkerPanel, biospecimens: DataFrame) -> DataFrame:
    """Return the `reported` group, `predicted` group and posterior `confidence` for each row of `biospecimens`.

    Each group is modeled by its allele count at each marker. Subtracting a family's own counts gives a held-out model
    for every family from a single fit, so an incorrect label cannot leak into its own prediction.
    """
    holdout_unit_expr = "coalesce(concat('family ', family_id), concat('person ', biospecimen_id)) AS unit"
    allele_totals = panel.genotypes.groupBy("biospecimen_id").agg(
        F.sum("copies").alias("alleles")
    )
    sample_labels = biospecimens.selectExpr(
        "biospecimen_id", "ancestry AS reported", holdout_unit_expr
    )
    samples = materialize(
        sample_labels.join(allele_totals, "biospecimen_id", "left").fillna(
            0, ["alleles"]
        )
    )

    scored = _candidate_groups(samples, panel).join(
        _marker_log_odds(samples, panel), ["biospecimen_id", "candidate"], "left"
    )
    log_odds = col("baseline") + zeroifnull("evidence")
    relative_odds = exp(
        log_odds - F.max(log_odds).over(Window.partitionBy("biospecimen_id"))
    )
    predictions = (
        scored.withColumn("odds", relative_odds)
        .groupBy("biospecimen_id")
        .agg(
            expr("min_by(candidate, struct(-odds, candidate)) AS predicted"),
            expr("1 / sum(odds) AS confidence"),
        )
    )
    return samples.select("biospecimen_id", "reported").join(
        predictions, "biospecimen_id", "left"
    )


def _candidate_groups(samples: DataFrame, panel: MarkerPanel) -> DataFrame:
    """Return, for each sample, the groups with members outside its family and their baseline log odds.

    The baseline covers the terms that are not specific to any one marker.
    """
    labelled = samples.filter("reported IS NOT NULL").withColumnRenamed(
        "reported", "candidate"
    )
    aggregates = (count("*").alias("members"), F.sum("alleles").alias("total"))
    group_totals = materialize(labelled.groupBy("candidate").agg(*aggregates))
    family_totals = (
        labelled.groupBy("unit", "candidate")
        .agg(*aggregates)
        .toDF("unit", "candidate", "own_members", "own_total")
    )
    prior = (
        panel.markers.agg(F.sum("allele_frequency")).first()[0] or 0.0
    ) * PRIOR_CHROMOSOMES
    # Classification scores every sample against every group; this cross join runs in blocks.
    join_inputs = (
        df.withColumn("prior", lit(prior))
        for df in (samples.drop("reported"), group_totals)
    )
    with_groups = block_join(*join_inputs, ["prior"])
    return (
        skew_join(with_groups, family_totals, ["unit", "candidate"], "left")
        .fillna(0, ["own_members", "own_total"])
        .filter("members > own_members")
        .selectExpr(
            "biospecimen_id",
            "candidate",
            "ln(members - own_members) - coalesce(alleles * ln(total - own_total + prior), 0) AS baseline",
        )
    )


def _marker_log_odds(samples: DataFrame, panel: MarkerPanel) -> DataFrame:
    """Sum the log odds over each sample's markers for each group, excluding the sample's family from the counts."""
    sample_genotypes = skew_join(panel.genotypes, samples, ["biospecimen_id"])
    labelled = sample_genotypes.filter("reported IS NOT NULL").withColumnRenamed(
        "reported", "candidate"
    )
    family_counts = materialize(
        labelled.groupBy("unit", "candidate", "marker").agg(
            F.sum("copies").alias("own_count")
        )
    )
    group_counts = family_counts.groupBy("candidate", "marker").agg(
        F.sum("own_count").alias("count")
    )
    with_counts = skew_join(
        skew_join(sample_genotypes, group_counts, ["marker"]),
        family_counts,
        ["unit", "candidate", "marker"],
        "left",
    )
    evidence_expr = f"sum(copies * log1p((count - coalesce(own_count, 0)) / ({PRIOR_CHROMOSOMES} * allele_frequency)))"
    return with_counts.groupBy("biospecimen_id", "candidate").agg(
        expr(evidence_expr).alias("evidence")
    )
