"""Check that approximate results stay within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from genosieve.analyses.summaries import estimate_distinct_variants
from genosieve.jobs.annotation_store import read_screen, write_screen
from genosieve.plans.annotation import approx_known_screen
from genosieve.plans.cohort import approx_study_variants
from genosieve.plans.quality import approx_depth_quantiles
from tests.rows import run_query

VARIANT_KEY = "chromosome, start, reference, alternate"


def test_sketches_estimate_distinct_variants_and_merge_across_runs(
    spark, data_dir, tmp_path
):
    exact_counts = run_query(
        f"""SELECT coalesce(study, 'ALL'), count(*), count(DISTINCT ({VARIANT_KEY})),
                   count(DISTINCT ({VARIANT_KEY})) FILTER (max_gnomad_topmed < 0.0001)
            FROM (SELECT *, coalesce(study_id, 'unknown') AS study
                  FROM {{{{carried}}}} LEFT JOIN biospecimens USING (biospecimen_id))
            GROUP BY ROLLUP (study)""",
        data_dir,
    )
    single_run_df = approx_study_variants(spark, data_dir, f"{tmp_path}/sketches")
    sketches_df = spark.read.parquet(f"{tmp_path}/sketches")
    for num_runs, estimates_df in enumerate(
        (single_run_df, estimate_distinct_variants(sketches_df.union(sketches_df))),
        start=1,
    ):
        assert {row[:2]: row[2:] for row in estimates_df.collect()} == {
            ("total" if study == "ALL" else "study", study): (
                num_runs * row_count,
                *(pytest.approx(n, 0.05, 2) for n in distinct_counts),
            )
            for study, row_count, *distinct_counts in exact_counts
        }


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    values_by_group = defaultdict(list)
    calls_query = "SELECT assay, dp, variant_allele_fraction FROM {{carried}} LEFT JOIN vcf_files USING (file_id)"
    for assay, *metric_values in run_query(calls_query, data_dir):
        for metric, value in zip(("dp", "variant_allele_fraction"), metric_values):
            if value is not None:
                values_by_group[assay or "unknown", metric].append(value)

    rows = approx_depth_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*group, p) for group in values_by_group for p in (5, 25, 50, 75, 95)
    )
    for row in rows:
        group = np.array(values_by_group[row.assay, row.metric])
        assert row.value_count == len(group) and row.estimate in group
        assert (group < row.estimate).mean() <= (row.percent + 1) / 100
        assert (group <= row.estimate).mean() >= (row.percent - 1) / 100


def test_known_variant_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    carrier_counts = run_query(
        f"SELECT {VARIANT_KEY}, count(DISTINCT biospecimen_id) FROM {{{{carried}}}} GROUP BY ALL",
        data_dir,
    )
    known_keys = {
        row[:4] for row in run_query("FROM {{known_pathogenic_variants}}", data_dir)
    }
    true_matches = {row for row in carrier_counts if row[:4] in known_keys}
    candidates = approx_known_screen(spark, data_dir).collect()
    assert true_matches and true_matches <= set(candidates) <= set(carrier_counts)
    assert (
        len(candidates) - len(true_matches)
        <= 0.01 * (len(carrier_counts) - len(true_matches)) + 5
    )


def test_full_screen_is_compact_and_selective_after_round_trip(spark, tmp_path):
    def make_variants_df(alternate):
        key_exprs = (
            "string(id % 22) AS chromosome",
            "id AS start",
            "'A' AS reference",
            f"'{alternate}' AS alternate",
        )
        return spark.range(200_000).selectExpr(*key_exprs)

    write_screen(
        make_variants_df("G").union(make_variants_df("G")), f"{tmp_path}/screen"
    )
    assert sum(path.stat().st_size for path in tmp_path.glob("screen/*")) <= 4 * 200_000
    screen = read_screen(spark, f"{tmp_path}/screen")
    assert screen.apply(make_variants_df("G")).count() == 200_000
    assert screen.apply(make_variants_df("T")).count() < 2000
