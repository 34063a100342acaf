"""Test duplicate detection, related groups, lineages and gene set cover against brute-force Python references."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from genosieve import read_gene_list
from genosieve.analyses import duplicates
from genosieve.analyses.duplicates import find_candidate_pairs
from genosieve.operators.graphs import connected_components
from genosieve.plans import families, reports
from genosieve.storage.working import materialize
from tests.rows import consequence, run_query, record, values, write_data_dir

VARIANT_KEY = "chromosome, start, reference, alternate"


@pytest.fixture(scope="module")
def kin_dir(tmp_path_factory) -> str:
    """Write a cohort with exact and near duplicates, a long chain of relatives, and a deep pedigree with a cycle."""
    rng = random.Random(3)
    variant_sets = {
        f"chain{n:02d}": {1, *range(100 + 6 * n, 112 + 6 * n)} for n in range(30)
    }
    variant_sets |= {
        f"common{n:02d}": {1, 2, *rng.sample(range(3, 9), rng.randrange(4))}
        for n in range(25)
    }
    variant_sets |= {
        "seven": set(range(900, 907)),
        "of ten": set(range(900, 910)),
        "of eleven": set(range(899, 910)),
    }
    for cluster in range(1000, 5000, 1000):
        for n in range(8):
            dropped, noise = rng.sample(range(20), n // 2), rng.sample(
                range(20, 30), n // 3
            )
            variant_sets[f"copy{cluster}.{n}"] = {
                cluster + offset for offset in {*range(20), *noise} - {*dropped}
            }
    records = [
        record(start, sample=sample)
        for sample, starts in variant_sets.items()
        for start in starts
    ]
    biospecimens = [
        dict(
            biospecimen_id=f"chain{n:02d}",
            father_id=f"chain{(n + 1) % 20:02d}",
            mother_id=f"common{n:02d}",
        )
        | dict(family_id=n // 10 or None)
        for n in range(30)
    ]
    tables = dict(
        vcf_records=[*records, *records[::7], record(1, sample=None)],
        biospecimens=biospecimens,
    )
    tables["consequences"] = [consequence(start) for start in (1, 106, 112)]
    return write_data_dir(tmp_path_factory.mktemp("kin"), **tables)


@pytest.fixture(params=["supplied", "awkward", "kin"])
def cohort_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def group_by_first_column(rows: list[tuple]) -> dict[str, set]:
    grouped = defaultdict(set)
    for key, *rest in rows:
        if key is not None:
            grouped[key].add(tuple(rest))
    return grouped


def shortest_path_lengths(source, neighbours) -> dict:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours(node):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def test_finds_all_duplicate_pairs_meeting_jaccard_threshold(spark, cohort_dir):
    sets = group_by_first_column(
        run_query(
            f"SELECT biospecimen_id, {VARIANT_KEY} FROM {{{{carried}}}}", cohort_dir
        )
    )
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    expected = [
        (a, b, n_shared, n_shared / n_union)
        for a, b, n_shared, n_union in overlaps
        if n_shared / n_union >= 0.7
    ]
    assert (
        sorted(families.approx_duplicate_samples(spark, cohort_dir).collect())
        == expected
    )


def test_candidate_pair_count_scales_linearly_with_duplicates(spark):
    rng, candidates = np.random.default_rng(0), {}
    frequencies = rng.beta(0.2, 0.8, 3000)
    for n_samples in (200, 2000):
        carried = rng.random((n_samples, 3000)) < frequencies
        # Every tenth sample duplicates the previous one, with over a quarter of its variants dropped.
        carried[1::10] = carried[::10] & (rng.random((n_samples // 10, 3000)) < 0.73)
        sizes = carried.sum(axis=1)
        n_shared = carried.astype(np.float32) @ carried.T.astype(np.float32)
        similarities = np.triu(n_shared / (sizes + sizes[:, None] - n_shared), 1)
        assert similarities[0, 2:].mean() > 0.4

        set_ids, variants = np.nonzero(carried)
        elements_df = spark.createDataFrame(
            pa.table({"set_id": set_ids, "size": sizes[set_ids], "variant": variants})
        )
        candidates[n_samples] = set(
            values(
                find_candidate_pairs(elements_df.repartition(8), 0.7), "set_a", "set_b"
            )
        )
        expected = set(zip(*np.nonzero(similarities >= 0.7)))
        assert (
            len(candidates[n_samples] & expected)
            >= 0.97 * len(expected)
            > n_samples / 15
        )
    assert len(candidates[2000]) <= 12 * len(candidates[200])


def make_carriers_df(spark, variant_sets: dict[str, set[int]]):
    samples, starts = zip(
        *(
            (sample, start)
            for sample, positions in variant_sets.items()
            for start in positions
        )
    )
    df = spark.createDataFrame(pa.table({"biospecimen_id": samples, "start": starts}))
    return df.selectExpr(
        "*", "'1' AS chromosome", "'A' AS reference", "'G' AS alternate"
    )


@pytest.mark.parametrize(
    "variants", [400, 40_000], ids=["common variants", "rare variants"]
)
def test_intermediate_table_size_is_bounded_for_many_small_samples(
    spark, monkeypatch, variants
):
    rng, row_counts = random.Random(5), []
    variant_sets = {
        f"S{n:04d}": set(rng.sample(range(variants), 30)) for n in range(2000)
    }
    variant_sets |= {
        f"T{n:04d}": set(sorted(variant_sets[f"S{n:04d}"])[3:]) for n in range(20)
    }

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(duplicates, "materialize", materialize_and_count)
    duplicates_df = duplicates.find_duplicate_samples(
        make_carriers_df(spark, variant_sets)
    )
    assert sorted(duplicates_df.collect()) == [
        (f"S{n:04d}", f"T{n:04d}", 27, 0.9) for n in range(20)
    ]
    assert max(row_counts) <= 2 * sum(map(len, variant_sets.values()))


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_duplicate_pairs_are_reported_once_for_any_rare_variant_count(spark, threshold):
    rng = random.Random(6)
    sets = {}
    for n in range(300):
        family_variants = range(100 + n // 6 * 6, 106 + n // 6 * 6)
        common = rng.sample(range(9), rng.randint(3, 9))
        rare = rng.sample(family_variants, rng.randint(0, 6))
        sets[f"S{n:03d}"] = {*common, *rare}
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    )
    expected = {
        (a, b, n_shared, n_shared / n_union)
        for a, b, n_shared, n_union in overlaps
        if n_shared / n_union >= threshold
    }
    rare_enriched = {
        sample
        for sample, starts in sets.items()
        if sum(start < 100 for start in starts) / len(starts) < threshold
    }
    guaranteed = {pair for pair in expected if rare_enriched.intersection(pair[:2])}

    actual = duplicates.find_duplicate_samples(
        make_carriers_df(spark, sets), threshold
    ).collect()
    assert {len(rare_enriched.intersection(pair[:2])) for pair in expected} == {0, 1, 2}
    assert guaranteed <= set(actual) <= expected and len(actual) == len(
        set(actual)
    ) >= 0.99 * len(expected)


def test_related_sample_groups_are_connected_components(spark, cohort_dir):
    samples = group_by_first_column(
        run_query("SELECT DISTINCT biospecimen_id FROM {{carried}}", cohort_dir)
    )
    rare_calls_sql = "{{carried}} WHERE max_gnomad_topmed < 0.001"
    rare_calls = run_query(
        f"SELECT DISTINCT biospecimen_id, {VARIANT_KEY} FROM {rare_calls_sql}",
        cohort_dir,
    )
    carrier_counts = Counter(row[1:] for row in rare_calls if row[0] is not None)
    sets = group_by_first_column(
        [row for row in rare_calls if carrier_counts[row[1:]] <= 50]
    )
    family_ids = dict(
        run_query("SELECT biospecimen_id, family_id FROM biospecimens", cohort_dir)
    )

    def get_related_samples(a):
        return [
            b
            for b in samples
            if len(sets[a] & sets[b]) >= max(5, len(sets[a]) / 4, len(sets[b]) / 4)
        ]

    groups = {
        sample: shortest_path_lengths(sample, get_related_samples) for sample in samples
    }
    expected = [
        (s, min(group), len(group), len({*map(family_ids.get, group)} - {None}))
        for s, group in groups.items()
    ]
    assert sorted(
        families.related_sample_groups(spark, cohort_dir).collect()
    ) == sorted(expected)


def test_lineage_traverses_carrier_parents_to_any_depth(spark, cohort_dir):
    carriers = set(
        run_query(
            f"SELECT biospecimen_id, {VARIANT_KEY} FROM {{{{finding_carriers}}}}",
            cohort_dir,
        )
    )
    pedigree = run_query(
        "SELECT biospecimen_id, father_id, mother_id FROM biospecimens", cohort_dir
    )
    parents = {child: parent_ids for child, *parent_ids in pedigree}

    def trace_lineage(carrier, *variant):
        depths = shortest_path_lengths(
            carrier,
            lambda child: [
                p for p in parents.get(child, ()) if (p, *variant) in carriers
            ],
        )
        origin = min(depths, key=lambda ancestor: (-depths[ancestor], ancestor))
        return (carrier, *variant, origin, depths[origin], len(depths) - 1)

    assert sorted(families.finding_lineage(spark, cohort_dir).collect()) == sorted(
        trace_lineage(*row) for row in carriers
    )


@pytest.mark.parametrize("remaining_edges", [0, 50, 1000])
def test_connected_components_handles_long_chain_star_and_self_loop(
    spark, remaining_edges
):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(n, 1000) for n in range(500, 800)]
        + [(2000, 2000), (1, 0)]
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "source int, target int"), None, remaining_edges
    )
    assert Counter(values(components_df, "component")) == {0: 301, 500: 301, 2000: 1}


def test_greedy_gene_list_maximizes_marginal_coverage(spark, data_dir, tmp_path):
    hits_sql = "FROM {{deleterious}} JOIN biospecimens USING (biospecimen_id) WHERE affected AND vep_impact = 'HIGH'"
    carriers, covered, expected = (
        group_by_first_column(
            run_query(f"SELECT symbol, biospecimen_id {hits_sql}", data_dir)
        ),
        set(),
        [],
    )
    for rank in range(1, 16):
        symbol = min(carriers, key=lambda gene: (-len(carriers[gene] - covered), gene))
        if newly_covered := carriers[symbol] - covered:
            covered |= newly_covered
            expected.append((rank, symbol, len(newly_covered), len(covered)))
    assert (
        expected
        and reports.greedy_gene_list(spark, data_dir, f"{tmp_path}/genes.txt").collect()
        == expected
    )
    assert values(read_gene_list(spark, f"{tmp_path}/genes.txt"), "symbol") == sorted(
        row[1] for row in expected
    )
