"""Check plans against hand-computed results on small synthetic inputs, covering ties, inclusive bounds and nulls."""

import math

import pytest

from genosieve.plans.catalogue import PLANS
from tests.rows import (
    assertion,
    clinvar_change,
    consequence,
    day,
    delivery_row,
    genotype,
    mutation,
    dbnsfp_row,
    record,
    write_data_dir,
)

HET, REF, HOM = (10, 10), (20, 0), (0, 20)
TRIO = [dict(biospecimen_id="child", father_id="dad", mother_id="mum")]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a plan on the given tables and collects the named columns, sorted with nulls last."""

    def run_plan(plan_name: str, columns: str, **tables) -> list[tuple]:
        result = (
            PLANS[plan_name](spark, write_data_dir(tmp_path, **tables))
            .select(*columns.split())
            .toArrow()
        )
        return [
            tuple(row.values())
            for row in result.sort_by(
                [(c, "ascending") for c in columns.split()]
            ).to_pylist()
        ]

    return run_plan


def trio_record(start, child_reads, father_reads, mother_reads, **changes) -> dict:
    return record(
        start,
        genotypes=[
            *map(
                genotype,
                ("child", "mum", "dad"),
                (child_reads, mother_reads, father_reads),
            )
        ],
        **changes,
    )


def test_gene_burden(run):
    affected_status = dict(a1=True, a2=True, a3=True, c1=False, c2=False, unknown=None)
    biospecimens = [
        dict(biospecimen_id=sample, affected=affected)
        for sample, affected in (affected_status | dict(no_file=True)).items()
    ]
    carried_variants = [
        (1, "a1"),
        (1, "a1"),
        (2, "a1"),
        (1, "a2"),
        (1, "unknown"),
        (3, "a3"),
        (3, "c1"),
        (4, "unknown"),
    ]
    actual = run(
        "gene_burden",
        "symbol case_carriers control_carriers cases controls odds_ratio p_value",
        vcf_records=[
            record(start, sample=sample)
            for start, sample in [*carried_variants, (9, "c2"), (5, "a1")]
        ],
        consequences=[
            consequence(start, symbol=symbol)
            for start, symbol in enumerate(["A", "A", "a", "B", None], 1)
        ],
        biospecimens=biospecimens,
    )
    # Of the ten possible pairs among five samples, three contain two cases and nine contain at least one case.
    assert actual == [
        ("A", 2, 0, 3, 2, pytest.approx(2.5 * 2.5 / (1.5 * 0.5)), pytest.approx(0.3)),
        ("a", 1, 1, 3, 2, pytest.approx(1.5 * 1.5 / (2.5 * 1.5)), pytest.approx(0.9)),
    ]


def test_clinvar_history(run):
    changes = [
        clinvar_change(3, "A1", 5),
        clinvar_change(2, "A1", 5),
        clinvar_change(4, "A1", 7, "delete"),
        clinvar_change(5, "A1", 9, clin_sig=None),
    ]
    ignored_changes = [
        clinvar_change(6, None, 1),
        clinvar_change(7, "A1", 6, "UPSERT"),
        clinvar_change(8, "never there", 1, "delete"),
    ]
    actual = run(
        "clinvar_history",
        "name start pathogenic valid_from valid_to",
        clinvar=[
            assertion(1),
            assertion(1),
            assertion(20, clin_sig=["pathogenic"]),
            assertion(30, name=None),
        ],
        clinvar_changes=changes * 2 + ignored_changes,
    )
    assert actual == [
        ("A1", 1, True, None, day(5)),
        ("A1", 3, True, day(5), day(7)),
        ("A1", 5, False, day(9), None),
        ("A20", 20, False, None, None),
    ]


def test_clinvar_as_of_call(run):
    actual = run(
        "clinvar_as_of_call",
        "file_id start pathogenic_then pathogenic_now",
        vcf_records=[
            record(start, file_id=file_id)
            for file_id in (4, 5, 5, 99)
            for start in (1, 2, 3)
        ],
        vcf_files=[delivery_row(4, "S1", 4), delivery_row(5, "S1", 5)],
        clinvar=[assertion(1), assertion(3, clin_sig=["Benign"])],
        clinvar_changes=[
            clinvar_change(1, "A1", 5, "delete"),
            clinvar_change(2, "new", 5),
        ],
    )
    assert actual == [(4, 1, True, False), (4, 2, False, True), (5, 2, True, True)]


def test_nearest_known_pathogenic(run):
    starts = (1000, 2000, 2001, 3000, 900_000)
    actual = run(
        "nearest_known_pathogenic",
        "chromosome start nearest_start distance known_nearby",
        vcf_records=[*map(record, starts * 2), record(5, contig_name="chr2")],
        consequences=[*map(consequence, starts), consequence(5, chromosome="2")],
        clinvar=[
            assertion(1000),
            assertion(3000, alternate="T"),
            assertion(2002, name=None),
        ],
        hgmd=[mutation(3000, alternate="C")],
    )
    assert actual == [
        ("1", 2000, 1000, 1000, 2),
        ("1", 2001, 3000, 999, 1),
        ("1", 3000, 3000, 0, 1),
        ("1", 900_000, 3000, 897_000, 0),
        ("2", 5, None, None, 0),
    ]


def test_split_multiallelic(run):
    padded_record = record(
        100,
        reference_allele="CAT",
        alternate_alleles=["CGT", "*", "CATAT", "c"],
        info_gnomad_3_1_1_af=[0.1, 0.2],
        genotypes=[genotype(reads=[4, 3, None, 2], calls=[3, 1, -1])],
    )
    actual = run(
        "split_multiallelic",
        "start reference alternate allele_no other_depth alt_depth calls info_gnomad_3_1_1_af",
        vcf_records=[
            padded_record,
            record(200, None, alternate_alleles=[None, "T"], genotypes=[]),
            record(300),
        ],
    )
    assert actual == [
        (100, "C", "CAT", 3, 7, 2, "[1, 0, -1]", None),
        (101, "A", "G", 1, 6, 3, "[0, 1, -1]", 0.1),
        (200, "A", "T", 2, None, None, None, None),
    ]


def test_threshold_sweep(run):
    actual = run(
        "threshold_sweep",
        "maf dpc_l aaf report_rows rescued_rows variants samples",
        vcf_records=[
            record(1, 0.0001),
            *[record(2, sample=None, reads=(8, 2))] * 2,
            record(3, 0.001, "S2"),
        ],
        consequences=map(consequence, (1, 2, 3)),
        dbnsfp=[dbnsfp_row(2, "5_10")],
        hgmd=[mutation(3)],
    )
    counts_by_thresholds = {row[:3]: row[3:] for row in actual}
    assert len(counts_by_thresholds) == 36
    assert counts_by_thresholds[0.0001, 0.5, 0.2] == (3, 1, 2, 1)
    assert (
        counts_by_thresholds[0.0001, 0.7, 0.2]
        == counts_by_thresholds[0.0001, 0.5, 0.3]
        == (1, 1, 1, 1)
    )
    assert counts_by_thresholds[0.001, 0.5, 0.2] == (4, 1, 3, 2)
    assert counts_by_thresholds[0.01, 0.3, 0.1] == (4, 0, 3, 2)


def test_filter_funnel(run):
    records_by_outcome = dict(
        not_biallelic=[
            record(1, alternate_alleles=a, split_from_multi_allelic=True)
            for a in (None, [], ["G", "T"])
        ],
        was_split=[
            record(1, reads=REF, split_from_multi_allelic=flag) for flag in (True, None)
        ],
        not_carried=[record(9, reads=(81, 19)), record(1, genotypes=[])],
        no_consequence=[record(4), record(1, alternate_alleles=[None])],
        kept_rare=[record(1, reads=(8, 2)), record(1, None), record(2), record(2)],
        kept_known=[record(2, 0.5)],
        too_common=[record(1, 0.0001), record(3, math.nan)],
        not_damaging=[record(3)],
    )
    actual = run(
        "filter_funnel",
        f"records {' '.join(records_by_outcome)}",
        vcf_records=[row for rows in records_by_outcome.values() for row in rows],
        consequences=[
            *map(consequence, (1, 1, 2, 3)),
            consequence(4, original_canonical=None),
        ],
        dbnsfp=[dbnsfp_row(1, "1_10"), dbnsfp_row(1, "5_10"), dbnsfp_row(3, "11_10")],
        clinvar=[assertion(2), assertion(3, name=None)],
    )
    assert actual == [(17, 3, 2, 2, 2, 4, 1, 2, 1)]


def test_filter_every_gene_list(run):
    gene_lists = dict(
        both=["GENA", "GENB", "GENA"],
        own=["GENA\N{NO-BREAK SPACE}"],
        other=["GENB", "GENA ", "gena"],
    )
    actual = run(
        "filter_every_gene_list",
        "list_name start variation_id",
        vcf_records=[record(1), record(2, 0.5), record(2, 0.5)],
        consequences=map(consequence, (1, 2)),
        clinvar=[assertion(start, geneinfo="GENB:2|GENA:1") for start in (1, 2)],
        gene_lists=[
            dict(list_name=name, line_no=n, value=v)
            for name in gene_lists
            for n, v in enumerate(gene_lists[name])
        ],
    )
    assert actual == [
        ("both", 1, "A1"),
        ("both", 2, "A2"),
        ("both", 2, "A2"),
        ("own", 1, None),
    ]


def test_filter_every_gene_list_with_cross_gene_entries_nulls_and_duplicates(run):
    gene_lists = {
        "a": ["GENA", None],
        "ab": ["GENA", "GENB"] * 2,
        "abc": ["GENA", "GENB", "GENC"],
        "ac": ["GENA", "GENC"],
    }
    gene_lists |= {"bc": ["GENB", "GENC"], None: ["GENA"]}
    actual = run(
        "filter_every_gene_list",
        "start list_name variation_id hgmd_id",
        vcf_records=[record(1), record(2, 0.5), record(3)],
        consequences=[consequence(1), consequence(2), consequence(3, symbol=None)],
        clinvar=[
            assertion(1, geneinfo="GENB:2"),
            assertion(1, geneinfo=None),
            assertion(2, name=None),
        ],
        hgmd=[mutation(1, symbol="GENC"), *[mutation(2, symbol="GENC")] * 2],
        gene_lists=[
            dict(list_name=name, line_no=n, value=v)
            for name in gene_lists
            for n, v in enumerate(gene_lists[name])
        ],
    )
    assert actual[:4] == [
        (1, "a", None, None),
        (1, "ab", "A1", None),
        (1, "abc", "A1", "H1"),
        (1, "ac", None, "H1"),
    ]
    assert actual[4:] == [(2, "abc", None, "H2")] * 2 + [(2, "ac", None, "H2")] * 2


def test_study_findings_rollup_with_nulls_and_duplicate_biospecimens(run):
    enrollments = [
        ("twice", "heart"),
        ("twice", "heart"),
        ("both", "heart"),
        ("both", "ALL"),
        ("none", None),
        (None, "x"),
    ]
    carried_variants = [
        (1, "twice"),
        (1, "twice"),
        (2, "twice"),
        (1, "both"),
        (2, "none"),
        (2, "absent"),
        (1, None),
    ]
    actual = run(
        "study_findings_rollup",
        "group_level study_id worst_impact findings known_findings samples variants",
        vcf_records=[
            record(start, sample=sample) for start, sample in carried_variants
        ],
        consequences=[
            consequence(1, vep_impact="HIGH"),
            consequence(1),
            consequence(2, vep_impact=None),
        ],
        clinvar=[assertion(1)],
        biospecimens=[
            dict(biospecimen_id=sample, study_id=study) for sample, study in enrollments
        ],
    )
    assert actual == [
        ("impact", "ALL", "HIGH", 4, 4, 2, 1),
        ("impact", "ALL", "unknown", 4, 0, 3, 1),
        ("study", "ALL", "ALL", 1, 1, 1, 1),
        ("study", "heart", "ALL", 5, 3, 2, 2),
        ("study", "unknown", "ALL", 2, 0, 2, 1),
        ("study_impact", "ALL", "HIGH", 1, 1, 1, 1),
        ("study_impact", "heart", "HIGH", 3, 3, 2, 1),
        ("study_impact", "heart", "unknown", 2, 0, 1, 1),
        ("study_impact", "unknown", "unknown", 2, 0, 2, 1),
        ("total", "ALL", "ALL", 8, 4, 4, 2),
    ]


def test_annotation_repeated_keys_with_nulls_nan_and_list_order(run):
    duplicate_key_rows = [
        consequence(1, hgvsc="x"),
        consequence(1, hgvsc="x"),
        consequence(1, hgvsp="x"),
    ]
    non_duplicate_rows = [
        consequence(1, alternate="g"),
        consequence(2),
        consequence(2, original_canonical=None),
    ]
    actual = run(
        "annotation_repeated_keys",
        "table_name start row_count distinct_rows",
        consequences=[
            *duplicate_key_rows,
            *non_duplicate_rows,
            *[consequence(3, alternate=None)] * 2,
        ],
        dbnsfp=[
            dbnsfp_row(2, None, sift_score=score)
            for score in (math.nan, math.nan, None, None, 0.0, -0.0)
        ],
        clinvar=[
            assertion(1, conditions=names)
            for names in (["a", "b"], ["b", "a"], [], [None], None, None)
        ],
        hgmd=[
            mutation(1),
            *[mutation(None)] * 2,
            *[mutation(4, id=None, alternate="")] * 2,
        ],
    )
    assert actual == [
        ("clinvar", 1, 6, 5),
        ("consequences", 1, 3, 2),
        ("dbnsfp", 2, 6, 3),
        ("hgmd", 4, 2, 1),
    ]


def test_trio_de_novo(run):
    candidates = [
        trio_record(1, (8, 2), (10, 0), REF),
        trio_record(1, (5, 15), REF, REF),
        trio_record(1, HOM, HET, REF),
    ]
    low_confidence = [
        trio_record(2, (4, 5), REF, REF),
        trio_record(2, HET, (9, 0), REF),
        trio_record(2, HET, REF, (99, 1)),
    ]
    actual = run(
        "trio_de_novo",
        "start child_fraction symbols",
        vcf_records=[
            *candidates,
            *low_confidence,
            trio_record(2, HET, None, REF),
            trio_record(2, HET, REF, REF, frequency=0.5),
        ],
        consequences=[
            consequence(1, symbol="a"),
            consequence(1),
            consequence(1, symbol=None),
            consequence(2),
        ],
        biospecimens=TRIO,
    )
    assert actual == [(1, 0.75, "GENA,a")]


def test_trio_compound_het(run):
    paternal = [
        trio_record(1, (8, 2), (8, 2), (81, 19)),
        trio_record(2, (2, 8), HOM, REF),
    ]
    maternal = [
        trio_record(2, HET, REF, HET, file_id=2),
        trio_record(3, HET, REF, HET, file_id=2),
    ]
    excluded = [
        trio_record(4, HET, HET, HET),
        trio_record(4, HOM, HET, REF),
        trio_record(4, HET, HET, (0, 0)),
    ]
    actual = run(
        "trio_compound_het",
        "symbol paternal_variant maternal_variant",
        vcf_records=(paternal + maternal + excluded) * 2,
        consequences=[
            consequence(start, symbol=symbol)
            for start in (1, 2, 3, 4)
            for symbol in ("G", None)
        ],
        biospecimens=TRIO,
    )
    assert actual == [
        ("G", "1:1:A:G", "1:2:A:G"),
        ("G", "1:1:A:G", "1:3:A:G"),
        ("G", "1:2:A:G", "1:3:A:G"),
    ]


def test_trio_mendel_errors(run):
    consistent = [
        ((8, 2), HOM, REF),
        ((2, 8), HET, REF),
        (REF, (2, 8), HET),
        (HOM, (8, 2), HET),
        (REF, REF, REF),
    ]
    inconsistent = [(HET, REF, REF), (HET, HOM, HOM), (HOM, HOM, (81, 19))]
    excluded = [
        trio_record(1, HET, REF, REF, contig_name="chrX"),
        trio_record(1, HET, REF, None),
    ]
    actual = run(
        "trio_mendel_errors",
        "biospecimen_id records errors error_rate",
        vcf_records=[
            *(trio_record(1, *reads) for reads in consistent + inconsistent),
            *excluded,
        ],
        biospecimens=TRIO,
    )
    assert actual == [("child", 8, 3, 0.375)]


def test_case_diagnoses(run):
    genes = {1: ["dom", "dom", "mito"], 2: ["rec"], 3: ["rec"], 4: ["odd", None]}
    inheritance_modes = dict(
        dom=[None, "dominant"],
        mito=["mitochondrial"],
        rec=["recessive"] * 2,
        odd=["Dominant", "dominant "],
    )
    starts_by_sample = dict(
        dominant=[1], two_hits=[2, 3], carrier=[2, 2, 4], nothing=[9], well=[1]
    )
    records = [
        record(start, sample=sample)
        for sample, starts in starts_by_sample.items()
        for start in starts
    ]
    records += [
        record(2, sample="homozygous", reads=HOM),
        record(1, genotypes=[genotype("uncalled", None, (-1, -1))]),
    ]
    studies = dict(
        dominant="A", carrier="A", nothing="A", uncalled="A", absent="A", lost="B"
    )
    cases = studies | dict(two_hits=None, homozygous=None)
    actual = run(
        "case_diagnoses",
        "biospecimen_id hits gene_ids status study_yield",
        vcf_records=records,
        consequences=[
            consequence(n, vep_impact="HIGH", ensembl_gene_id=gene)
            for n in genes
            for gene in genes[n]
        ],
        gene_inheritance=[
            dict(ensembl_gene_id=gene, inheritance=inheritance_modes[gene])
            for gene in inheritance_modes
        ],
        biospecimens=[
            dict(biospecimen_id=sample, study_id=study, affected=True)
            for sample, study in cases.items()
        ],
    )
    assert actual == [
        ("absent", 0, None, "no_data", 0.25),
        ("carrier", 2, None, "partial", 0.25),
        ("dominant", 1, "dom,mito", "explained", 0.25),
        ("homozygous", 1, "rec", "explained", 1.0),
        ("lost", 0, None, "no_data", None),
        ("nothing", 0, None, "unexplained", 0.25),
        ("two_hits", 2, "rec", "explained", 1.0),
        ("uncalled", 0, None, "unexplained", 0.25),
    ]
