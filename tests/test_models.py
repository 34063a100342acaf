"""Test fitted models against dense linear algebra where an exact solution exists, otherwise by held-out accuracy."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from genosieve.analyses.quality import extract_biallelic_calls
from genosieve.errors import ConvergenceError
from genosieve.models import components
from genosieve.models.ancestry import assign_ancestry
from genosieve.models.association import run_association_test, with_covariates
from genosieve.models.call_quality import build_call_examples, fit_call_quality
from genosieve.models.components import compute_principal_components
from genosieve.models.logistic import LogisticModel
from genosieve.models.markers import MarkerPanel
from genosieve.models.mixture import fit_mixtures, build_read_count_histogram
from genosieve.models.pathogenicity import (
    fit_pathogenicity,
    build_predictor_examples,
    score_variants,
)
from genosieve.plans import models
from genosieve.plans.folder import DataFolder
from genosieve.storage.working import materialize
from tests.comparison import assert_same_rows
from tests.rows import run_query


def held_out_auc(scored_pdf: pd.DataFrame) -> float:
    test_pdf = scored_pdf[scored_pdf.held_out & scored_pdf.label.notna()]
    n_pos = (test_pdf.label == 1).sum()
    n_neg = (test_pdf.label == 0).sum()
    assert min(n_pos, n_neg) >= 300
    return (
        test_pdf.score.rank()[test_pdf.label == 1].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


def with_held_out_labels_flipped(examples_df):
    return examples_df.withColumn("label", expr("if(held_out, 1 - label, label)"))


def test_pathogenicity_model_meets_auc_threshold_and_can_be_reloaded(
    spark, large_dir, tmp_path
):
    scored = models.pathogenicity_model(spark, large_dir, f"{tmp_path}/model").toArrow()
    assert held_out_auc(scored.to_pandas()) >= 0.91
    data = DataFolder(spark, large_dir)
    examples_df = build_predictor_examples(data.table("dbnsfp"), data.table("clinvar"))
    assert_same_rows(
        score_variants(
            examples_df, LogisticModel.load(spark, f"{tmp_path}/model")
        ).toArrow(),
        scored,
    )


def test_edge_case_variants_are_labelled_and_scored_without_label_leakage(
    spark, awkward_dir
):
    data = DataFolder(spark, awkward_dir)
    examples_df = build_predictor_examples(data.table("dbnsfp"), data.table("clinvar"))
    scored_df = score_variants(examples_df, fit_pathogenicity(examples_df))
    labels_sql = """
        SELECT chromosome, start, reference, alternate, CASE WHEN harmful <> benign THEN harmful::INTEGER END
        FROM (SELECT chromosome, start, reference, alternate,
                     bool_or(clin_sig && ['Pathogenic', 'Likely_pathogenic']) AS harmful,
                     bool_or(clin_sig && ['Benign', 'Likely_benign']) AS benign
              FROM dbnsfp LEFT JOIN clinvar USING (chromosome, start, reference, alternate) GROUP BY ALL)"""
    rows = scored_df.collect()
    assert sorted(row[:5] for row in rows) == sorted(run_query(labels_sql, awkward_dir))
    assert all(
        0 <= row.score <= 1 and row.held_out == (row.chromosome in ("2", "10"))
        for row in rows
    )
    flipped_model = fit_pathogenicity(with_held_out_labels_flipped(examples_df))
    assert_same_rows(
        score_variants(examples_df, flipped_model).toArrow(), scored_df.toArrow()
    )


def test_call_quality_model_meets_auc_threshold(spark, large_dir):
    assert (
        held_out_auc(models.call_quality_model(spark, large_dir).toArrow().to_pandas())
        >= 0.88
    )


def test_edge_case_calls_are_scored_without_label_leakage(spark, awkward_dir, tmp_path):
    records_df = DataFolder(spark, awkward_dir).records
    scores = [
        row.score
        for row in models.call_quality_model(
            spark, awkward_dir, f"{tmp_path}/model"
        ).collect()
    ]
    assert len(scores) == records_df.count() and all(
        0 <= score <= 1 for score in scores
    )
    flipped_model = fit_call_quality(
        with_held_out_labels_flipped(build_call_examples(records_df))
    )
    for name, effects in LogisticModel.load(spark, f"{tmp_path}/model").effects.items():
        assert flipped_model.effects[name] == pytest.approx(effects)


def fit_reference_mixtures(data_dir: str, iterations: int) -> list[tuple]:
    calls_sql = """
        SELECT coalesce(caller, 'unknown'), ad[1], ad[2] FROM {{loaded_sites}} LEFT JOIN vcf_files USING (file_id)
        WHERE NOT split_from_multi_allelic AND len(alternate_alleles) = 1
              AND ad[1] >= 0 AND ad[2] >= 0 AND ad[1]::BIGINT + ad[2] >= 10"""
    reads_by_caller, fitted = defaultdict(list), []
    for caller, *reads in run_query(calls_sql, data_dir):
        reads_by_caller[caller].append(reads)
    for caller, reads in sorted(reads_by_caller.items()):
        ref, alt = np.array(reads, float).T
        mixture = [(fraction, 1 / 3) for fraction in (0.1, 0.5, 0.9)]
        for _ in range(iterations):
            log_probs = np.array(
                [
                    math.log(w) + alt * math.log(f) + ref * math.log(1 - f)
                    for f, w in mixture
                ]
            )
            responsibilities = np.exp(log_probs - np.logaddexp.reduce(log_probs))
            mixture = [
                (np.clip(r @ alt / (r @ (ref + alt)), 0.001, 0.999), r.mean())
                for r in responsibilities
            ]
        fitted += [
            (caller, i, *map(pytest.approx, params), len(reads))
            for i, params in enumerate(mixture)
        ]
    return fitted


def test_histogram_mixture_matches_per_call_reference(spark, data_dir):
    assert sorted(
        models.allele_fraction_mixture(spark, data_dir).collect()
    ) == fit_reference_mixtures(data_dir, 20)


def test_mixture_matches_reference_when_histogram_spans_multiple_tasks(
    spark, supplied_dir
):
    data = DataFolder(spark, supplied_dir)
    histogram_df = build_read_count_histogram(
        extract_biallelic_calls(data.records), data.deliveries
    )
    assert sorted(
        fit_mixtures(histogram_df, 3, cells_per_task=10).collect()
    ) == fit_reference_mixtures(supplied_dir, 3)


def assert_matches_dense_pca(pca_pdf: pd.DataFrame, data_dir: str) -> None:
    markers_sql = """
        SELECT biospecimen_id, concat_ws(':', chromosome, start, reference, alternate), copies
        FROM {{sample_copies}} JOIN {{cohort_variant_counts}} USING (chromosome, start, reference, alternate)
        WHERE allele_frequency BETWEEN 0.05 AND 0.95 AND chromosome IN (SELECT range::VARCHAR FROM range(1, 23))"""
    samples = sorted(sample for (sample,) in run_query("FROM {{sequenced}}", data_dir))
    copies = (
        pd.DataFrame(run_query(markers_sql, data_dir))
        .pivot(index=0, columns=1, values=2)
        .reindex(samples)
        .fillna(0)
    )
    left_vectors, singular_values, _ = np.linalg.svd(
        copies - copies.mean(), full_matrices=False
    )

    pca_pdf = pca_pdf.sort_values("biospecimen_id")
    assert list(pca_pdf.biospecimen_id) == samples and list(
        pca_pdf.markers_carried
    ) == list((copies > 0).sum(axis=1))
    for i, name in enumerate(("pc1", "pc2", "pc3")):
        assert pca_pdf[name].mean() == pytest.approx(0, abs=1e-9)
        assert (pca_pdf[name] ** 2).sum() == pytest.approx(
            singular_values[i] ** 2, rel=0.02
        )
        assert abs(np.corrcoef(pca_pdf[name], left_vectors[:, i])[0, 1]) >= 0.99


def test_pca_matches_dense_svd(spark, data_dir):
    assert_matches_dense_pca(
        models.ancestry_components(spark, data_dir).toPandas(), data_dir
    )


def test_iterative_pca_matches_dense_svd(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    panel = MarkerPanel.of(data.carried(), data.sequenced().count())
    pca_df = compute_principal_components(panel, data.sequenced(), direct_markers=0)
    assert_matches_dense_pca(pca_df.toPandas(), awkward_dir)


def test_pca_on_large_panel_converges_within_tolerance_or_raises(spark, monkeypatch):
    rng = np.random.default_rng(0)
    group_frequencies = np.clip(
        rng.uniform(0.1, 0.3, 3300) + rng.normal(0, 0.1, (4, 3300)), 0.05, 0.95
    )
    copies = rng.binomial(2, group_frequencies[np.repeat(range(4), [60, 30, 18, 12])])
    sample_ids, marker_ids = np.nonzero(copies)
    tables = (
        {"marker": range(3300), "allele_frequency": copies.mean(axis=0) / 2},
        {
            "biospecimen_id": sample_ids,
            "marker": marker_ids,
            "copies": copies[sample_ids, marker_ids],
        },
        {"biospecimen_id": range(120)},
    )
    frequencies_df, genotypes_df, samples_df = (
        materialize(spark.createDataFrame(pa.table(cols))) for cols in tables
    )
    panel = MarkerPanel(frequencies_df, genotypes_df, 120)
    pca_pdf = (
        compute_principal_components(panel, samples_df)
        .toPandas()
        .sort_values("biospecimen_id")
    )
    left_vectors, singular_values, _ = np.linalg.svd(
        copies - copies.mean(axis=0), full_matrices=False
    )
    for i, name in enumerate(("pc1", "pc2", "pc3")):
        assert (pca_pdf[name] ** 2).sum() == pytest.approx(
            singular_values[i] ** 2, rel=0.02
        )
        assert abs(np.corrcoef(pca_pdf[name], left_vectors[:, i])[0, 1]) >= 0.99
    monkeypatch.setattr(components, "MAX_ITERATIONS", 1)
    with pytest.raises(ConvergenceError):
        compute_principal_components(panel, samples_df)


@pytest.mark.parametrize("direct_markers", [0, 10])
def test_components_beyond_matrix_rank_are_zero(spark, direct_markers):
    genotypes_df = spark.createDataFrame(
        [("a", 7, 2)], "biospecimen_id string, marker long, copies int"
    )
    panel = MarkerPanel(
        spark.createDataFrame([(7, 0.5)], "marker long, allele_frequency double"),
        genotypes_df,
        2,
    )
    samples_df = spark.createDataFrame([("a",), ("b",)], "biospecimen_id string")
    rows = sorted(
        compute_principal_components(
            panel, samples_df, direct_markers=direct_markers
        ).collect()
    )
    assert [(abs(row.pc1), row.pc2, row.pc3) for row in rows] == [
        (pytest.approx(1), 0, 0)
    ] * 2


def test_ancestry_predictions_are_accurate_and_calibrated(spark, large_dir):
    labelled_pdf = (
        models.ancestry_assignment(spark, large_dir)
        .toPandas()
        .dropna(subset="reported")
    )
    accuracy = (labelled_pdf.predicted == labelled_pdf.reported).mean()
    assert len(labelled_pdf) >= 500 and accuracy >= 0.85
    assert labelled_pdf.confidence.mean() == pytest.approx(accuracy, abs=0.07)


def test_ancestry_predictions_ignore_labels_from_same_family(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    panel = MarkerPanel.of(data.carried(), data.sequenced().count())
    ((family_id,),) = run_query("SELECT mode(family_id) FROM biospecimens", awkward_dir)
    members_df = data.biospecimens.where(col("family_id") == family_id).select(
        "biospecimen_id"
    )

    def predict_with_family_label(label):
        samples_df = data.biospecimens.withColumn(
            "ancestry", expr(f"if(family_id = {family_id}, {label}, ancestry)")
        )
        return (
            assign_ancestry(panel, samples_df)
            .join(members_df, "biospecimen_id")
            .drop("reported")
            .toArrow()
        )

    unlabelled = predict_with_family_label("NULL")
    assert unlabelled.num_rows > 1 and unlabelled["predicted"].null_count == 0
    assert_same_rows(
        predict_with_family_label("if(affected, 'north', 'a new group')"), unlabelled
    )


def test_ancestry_predictions_are_null_without_labels(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    samples_df = data.biospecimens.withColumn("ancestry", lit(None).cast("string"))
    rows = assign_ancestry(MarkerPanel.of(data.carried(), 25), samples_df).collect()
    assert [row[1:] for row in rows] == [(None, None, None)] * samples_df.count()


def test_assign_ancestry_supports_high_cardinality_labels(spark):
    samples_df = spark.range(2002).selectExpr(
        "id AS biospecimen_id", "id AS family_id", "string(id DIV 2) AS ancestry"
    )
    genotypes_df = samples_df.selectExpr(
        "biospecimen_id", "bigint(ancestry) marker", "2 copies", "1e-3 allele_frequency"
    )
    panel = MarkerPanel(
        genotypes_df.select("marker", "allele_frequency").distinct(), genotypes_df, 2002
    )
    assert (
        assign_ancestry(panel, samples_df).where("predicted = reported").count() == 2002
    )


def test_adjustment_for_small_studies_matches_dense_logistic_regression(spark):
    rng = np.random.default_rng(0)
    study = np.repeat(range(70), [40] * 60 + [25] * 10)
    in_small_study = study >= 60
    ancestry = rng.normal(study % 3, 1)
    affected = rng.random(len(study)) < 1 / (
        1 + np.exp(2.5 - 3.5 * in_small_study - 0.5 * ancestry)
    )
    affected[study == 0] = False
    is_carrier = rng.random(len(study)) < np.where(in_small_study, 0.5, 0.03)
    samples_pdf = pd.DataFrame(
        {
            "biospecimen_id": range(len(study)),
            "affected": affected,
            "sex": "male",
            "pc1": ancestry,
        }
    )
    samples_pdf = samples_pdf.assign(
        group_id=samples_pdf.biospecimen_id,
        study_id=[f"S{n}" if n < 69 else None for n in study],
    )

    samples_df, pca_df = map(
        spark.createDataFrame,
        (samples_pdf.drop(columns="pc1"), samples_pdf[["biospecimen_id", "pc1"]]),
    )
    carriers_df = spark.createDataFrame(
        samples_pdf[is_carrier][["biospecimen_id"]].assign(symbol="no effect")
    )
    gene = run_association_test(
        carriers_df, *with_covariates(samples_df, pca_df)
    ).first()

    design = np.column_stack([np.eye(70)[study], ancestry])
    coefficients = np.zeros(71)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        weighted_design = design.T * probs * (1 - probs)
        coefficients += np.linalg.solve(
            weighted_design @ design, design.T @ (affected - probs)
        )
    residuals = is_carrier - design @ np.linalg.solve(
        weighted_design @ design, weighted_design @ is_carrier
    )
    z = (
        is_carrier
        @ (affected - probs)
        / math.sqrt(residuals**2 @ (probs * (1 - probs)))
    )
    assert gene.p_value > 0.01 and gene.z == pytest.approx(z, abs=0.02)


def test_association_detects_causal_gene_and_controls_for_study_and_kinship(spark):
    rng = np.random.default_rng(5)
    n_families, family_size = 600, 4
    in_high_risk_study = rng.random(n_families) < 0.5
    carrier_masks = {f"chance{n}": rng.random(n_families) < 0.2 for n in range(150)}
    carrier_masks["confounded"] = rng.random(n_families) < np.where(
        in_high_risk_study, 0.5, 0.05
    )
    carrier_masks |= {
        "causal": rng.random(n_families) < 0.15,
        "same as study": in_high_risk_study,
    }
    affected = (
        rng.random(n_families)
        < 0.15 + 0.4 * in_high_risk_study + 0.4 * carrier_masks["causal"]
    )
    # Family members are identical, so treating them as independent would double every z-score.
    samples_pdf = pd.DataFrame(
        {
            "group_id": range(n_families),
            "affected": affected,
            "study_id": in_high_risk_study.astype(str),
        }
    )
    samples_pdf = samples_pdf.loc[samples_pdf.index.repeat(family_size)].assign(
        biospecimen_id=range(n_families * family_size), pc1=0.0
    )
    carriers_pdf = pd.concat(
        samples_pdf[np.repeat(mask, family_size)].assign(symbol=symbol)
        for symbol, mask in carrier_masks.items()
    )

    input_dfs = map(
        spark.createDataFrame, (carriers_pdf[["biospecimen_id", "symbol"]], samples_pdf)
    )
    genes_pdf = run_association_test(*input_dfs, ["pc1"]).toPandas().set_index("symbol")
    assert genes_pdf.z["causal"] > 4 and genes_pdf.p_value["causal"] < 1e-4
    assert genes_pdf.p_value["confounded"] > 0.01 and math.isnan(
        genes_pdf.z["same as study"]
    )
    assert list(genes_pdf.index[genes_pdf.corrected_p_value < 0.05]) == ["causal"]
    assert genes_pdf.z.filter(like="chance").std() == pytest.approx(1, abs=0.2)


def test_association_carrier_counts_match_unadjusted_burden_test(spark, data_dir):
    genes = models.adjusted_gene_association(spark, data_dir).collect()
    assert sorted(gene[:3] for gene in genes) == sorted(
        row[:3] for row in run_query("FROM {{gene_burden}}", data_dir)
    )
    assert all(gene.p_value is None or 0 <= gene.p_value <= 1 for gene in genes)
