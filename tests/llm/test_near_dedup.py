"""Tests for near-duplicate detection against a brute-force pairwise comparison of full shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest

from genosieve.llm import plans, statements
from genosieve.llm.group_links import iter_spanning_edges
from genosieve.llm.minhash import MinHash
from genosieve.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from genosieve.llm.prefix_filter import possible_partners
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    generate_prose,
    split_words,
    run_duckdb_query,
    with_conflicting_columns,
)


def brute_force_near_dedup(texts: dict[int, str | None]) -> set[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").encode().lower().decode())
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    labels = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return {
        (doc_id, len(shingles[doc_id]), labels[doc_id], doc_id == labels[doc_id])
        for doc_id in texts
    }


def replace_random_words(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"edit{rng.random()}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def make_overlapping_sets(
    num_pairs: int, num_shared: int, num_extra: int
) -> list[np.ndarray]:
    """Return a flat list of set pairs, where each second set extends the first by `num_extra` elements."""
    hashes = np.random.default_rng(0).integers(
        1 << 63, size=(num_pairs, num_shared + num_extra), dtype=np.uint64
    )
    return [members for row in hashes for members in (row[:num_shared], row)]


def test_similarity_threshold_case_folding_and_edge_case_texts(spark):
    words = [f"w{i}" for i in range(104)]
    long_text = generate_prose(1, 100_000)
    texts = [
        *(" ".join(words), " ".join(words[:79]), " ".join(words[26:])),
        *(
            "Just Three Words",
            "just  three\nWORDS",
            "just three",
            "Élan vital",
            "élan vital",
        ),
        *(long_text, long_text[50_000:], long_text[:300_000]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts_by_id = dict(enumerate(texts, -3))
    groups = set(
        map(
            tuple,
            find_near_duplicate_groups(
                create_documents_df(spark, texts_by_id.items())
            ).collect(),
        )
    )
    assert groups == brute_force_near_dedup(texts_by_id)
    assert {(-2, 75, -3, False), (-1, 74, -1, True)} <= groups


@pytest.mark.parametrize("block_members", [1024, 12, 3])
def test_clusters_and_chains_match_brute_force_across_block_sizes(spark, block_members):
    rng = random.Random(2)
    cluster = [
        replace_random_words(generate_words(3, 150), rng.randrange(7), rng)
        for _ in range(120)
    ]
    chain = [generate_words(4, 150)]
    for _ in range(40):
        chain.append(replace_random_words(chain[-1], 3, rng))
    shared_prefix_docs = [
        generate_words(5, 100) + generate_words(seed, 10 + seed % 25)
        for seed in range(10, 70)
    ]
    texts = [" ".join(words) for words in cluster + chain + shared_prefix_docs]
    texts_by_id = dict(zip(rng.sample(range(10**12), len(texts)), texts))
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts_by_id.items()), block_members=block_members
    )
    assert set(map(tuple, groups_df.collect())) == brute_force_near_dedup(texts_by_id)


@pytest.mark.parametrize("with_template", [False, True])
def test_templated_pages_are_linked_only_via_template_document(spark, with_template):
    template = generate_words(1, 104)
    texts = {
        doc_id: " ".join(template + generate_words(doc_id, 25))
        for doc_id in range(10, 210)
    }
    texts |= {500: " ".join(template)} if with_template else {501: f"{texts[77]} more"}
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts.items()), block_members=4
    )
    assert set(map(tuple, groups_df.collect())) == brute_force_near_dedup(texts)


def test_prefix_filter_keeps_similar_pairs_and_prunes_template_only_matches(
    spark, tmp_path
):
    rng = random.Random(0)
    groups = {
        1: [set(rng.sample(range(22), rng.randint(1, 12))) for _ in range(150)],
        2: [{*range(100), *range(1000 * n, 1000 * n + 25)} for n in range(1, 100)],
        3: [
            {*range(100), *range(1000 * n, 1000 * n + 25 * bool(n))} for n in range(100)
        ],
    }
    rows = [
        (key, n, n, np.array(sorted(hashes)).tobytes())
        for key, sets in groups.items()
        for n, hashes in enumerate(sets)
    ]
    members_df = spark.createDataFrame(
        rows, "group long, node long, label long, payload binary"
    )
    lead_flags = {
        (row.group, row.node): row.leads
        for row in possible_partners(members_df, str(tmp_path), 75).collect()
    }
    pairs = combinations(enumerate(groups[1]), 2)
    similar_pairs = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 4 * len(left & right) >= 3 * len(left | right)
    ]
    assert similar_pairs and all(
        lead_flags[1, a] | lead_flags[1, b] for a, b in similar_pairs
    )
    assert {key: flag for key, flag in lead_flags.items() if key[0] > 1} == {
        (3, n): n == 0 for n in range(100)
    }


def test_drop_near_duplicates_preserves_columns_duplicate_rows_and_null_ids(spark):
    text = generate_prose(1, 80)
    docs = create_documents_df(
        spark,
        [
            (1, text),
            (1, text),
            (2, f"{text} More."),
            (2, f"{text} More."),
            (None, text),
            (3, None),
        ],
    )
    rows = drop_near_duplicates(
        with_conflicting_columns(docs, "kept", "component_id", "group")
    ).collect()
    assert sorted(row.doc_id or 0 for row in rows) == [0, 1, 1, 3]
    assert {row.kept for row in rows} == {"mine"}


def test_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize(("common", "own"), [(3, 1), (30, 70)])
def test_corrected_jaccard_estimate_is_unbiased(bits, common, own):
    minhash = MinHash(bits=bits)
    signatures = minhash.signatures(
        minhash.minima(make_overlapping_sets(300, common, own))
    )
    estimates = [
        minhash.estimate(left, right[None])[0]
        for left, right in zip(signatures[::2], signatures[1::2])
    ]
    assert signatures.shape[1] == 32 * bits
    assert np.mean(estimates) == pytest.approx(common / (common + own), abs=0.01)


@pytest.mark.parametrize(("common", "own"), [(3, 1), (60, 20)])
def test_pairs_at_threshold_pass_lsh_banding_and_estimate_filter(common, own):
    minhash = MinHash()
    minima = minhash.minima(make_overlapping_sets(5000, common, own))
    band_keys = minhash.band_keys(minima)
    matcher = minhash.estimate_matcher(list(map(bytes, minhash.signatures(minima))))
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all()
    assert all(matcher(i, np.array([i + 1]))[0] for i in range(0, len(minima), 2))


def test_duplicate_cluster_requires_linear_number_of_comparisons():
    compared = []

    def match_all(member: int, candidates: np.ndarray) -> np.ndarray:
        compared.extend(candidates)
        return np.ones(len(candidates), bool)

    assert (
        len(list(iter_spanning_edges(np.arange(1000), match_all)))
        == len(compared)
        == 999
    )


def test_plan_matches_sql(spark, supplied_dir):
    expected = run_duckdb_query(statements.NEAR_DUPLICATES, supplied_dir)
    assert_same_rows(plans.near_duplicates(spark, supplied_dir).toArrow(), expected)
