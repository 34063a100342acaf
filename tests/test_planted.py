"""Test that quality checks detect anomalies injected into simulated calls, with few false positives."""

import math

import numpy as np
import pytest

from genosieve.plans import families, quality
from genosieve.schema import VARIANT_KEY
from tests.rows import run_query, record, values, write_data_dir

HET, HOM = (10, 10), (0, 20)


def test_homozygosity_runs_detects_only_dense_uninterrupted_runs(spark, tmp_path):
    dense_starts = range(1, 2_000_002, 20_000)
    starts_by_sample = dict(
        dense=dense_starts,
        scattered=range(1, 250_000_000, 60_000_000),
        thin=range(1, 20_000_000, 200_000),
        gap=[*range(1, 500_000, 2000), *range(1_600_000, 2_100_000, 2000)],
        interrupted=range(1, 1_900_000, 20_000),
        twice=[*dense_starts, *(start + 50_000_000 for start in dense_starts)],
    )
    records = [
        record(start, sample=name, reads=HOM)
        for name in starts_by_sample
        for start in starts_by_sample[name]
    ]
    input_dir = write_data_dir(
        tmp_path, vcf_records=[*records, record(950_000, sample="interrupted")]
    )
    runs_df = families.homozygosity_runs(spark, input_dir)
    assert runs_df.count() == len(starts_by_sample)
    runs = values(runs_df.filter("runs > 0"), "biospecimen_id", "runs", "run_bases")
    assert runs == [("dense", 1, 2_000_001), ("twice", 2, 4_000_002)]


def test_estimates_contamination_fractions_up_to_half(spark, tmp_path):
    rng = np.random.default_rng(0)
    fractions = [0, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5]
    records = []
    for file_id, fraction in enumerate(fractions):
        frequencies = rng.uniform(0.1, 0.9, 1500)
        sample_vaf, contaminant_vaf = rng.binomial(2, frequencies, (2, 1500)) / 2
        alt_depths = rng.binomial(
            40,
            np.clip(
                (1 - fraction) * sample_vaf + fraction * contaminant_vaf, 0.002, 0.998
            ),
        )
        sites = enumerate(zip(frequencies, alt_depths), 1)
        records += [
            record(n, freq, reads=(40 - alt, alt), file_id=file_id)
            for n, (freq, alt) in sites
            if alt > 2
        ]
    input_dir = write_data_dir(tmp_path, vcf_records=[*records, record(1, file_id=99)])
    *estimates, no_sites_row = (
        quality.sample_contamination(spark, input_dir).sort("file_id").collect()
    )
    assert [row.foreign_share for row in estimates] == pytest.approx(
        fractions, abs=0.031
    )
    assert [row.contaminated for row in estimates[:2] + estimates[3:]] == [
        False
    ] * 2 + [True] * 5
    assert tuple(no_sites_row) == (99, 0, None, None, None)


def test_sample_contamination_returns_one_valid_row_per_file(spark, data_dir):
    rows = quality.sample_contamination(spark, data_dir).collect()
    assert sorted(row[:1] for row in rows) == run_query(
        "SELECT DISTINCT file_id FROM vcf_records ORDER BY 1", data_dir
    )
    assert all(
        0 <= row.foreign_share <= 0.5 and row.support >= 0 for row in rows if row.sites
    )


def test_hardy_weinberg_flags_excess_heterozygosity(spark, tmp_path):
    rng, n_samples = np.random.default_rng(1), 600
    copies = {
        start: rng.binomial(2, rng.uniform(0.01, 0.99), n_samples)
        for start in range(10, 50)
    }
    copies |= {
        1: np.ones(n_samples),
        2: np.arange(n_samples) < 120,
        3: np.arange(n_samples) < 2,
    }
    records = [
        record(start, sample=f"S{sample_index}", reads=HOM if alt_copies == 2 else HET)
        for start in copies
        for sample_index, alt_copies in enumerate(copies[start])
        if alt_copies
    ]
    rows = (
        quality.hardy_weinberg_balance(
            spark, write_data_dir(tmp_path, vcf_records=records)
        )
        .sort("start")
        .collect()
    )
    assert [row.excess for row in rows[:3]] == [True, True, False] and sum(
        row.excess for row in rows[3:]
    ) <= 1
    # With no alternate homozygotes, each successive alternate allele must not pair with any earlier one.
    assert rows[1].p_value == pytest.approx(
        math.prod(1 - n / (2 * n_samples - n) for n in range(120))
    )


def test_hardy_weinberg_flags_recurrent_artifacts_with_few_false_positives(
    spark, large_dir
):
    flagged = set(
        values(
            quality.hardy_weinberg_balance(spark, large_dir).filter("artifact"),
            *VARIANT_KEY,
        )
    )
    recurrent = set(values(quality.recurrent_artifacts(spark, large_dir), *VARIANT_KEY))
    assert recurrent and recurrent <= flagged and len(flagged) < 2 * len(recurrent)
