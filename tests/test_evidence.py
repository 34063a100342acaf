"""Test finding classification with one synthetic finding in an affected child per evidence type."""

from genosieve.analyses.evidence import gather_evidence, classify_findings
from genosieve.plans.second_look import clinical_evidence_classes
from tests.rows import (
    assertion,
    consequence,
    genotype,
    mutation,
    dbnsfp_row,
    run_query,
    record,
    sources,
    table,
    values,
)

CARRIES, LACKS = (10, 10), (20, 0)


def trio_record(start, father_reads, mother_reads):
    return record(
        start,
        genotypes=[
            genotype("child"),
            genotype("mum", mother_reads),
            genotype("dad", father_reads),
        ],
    )


def test_each_evidence_type_contributes_to_score(spark):
    biospecimens = [
        dict(
            biospecimen_id="child",
            family_id=1,
            affected=True,
            father_id="dad",
            mother_id="mum",
        ),
        *(
            dict(biospecimen_id=sibling, family_id=2, affected=True)
            for sibling in ("first", "second")
        ),
    ]
    records = [
        trio_record(1, LACKS, LACKS),
        trio_record(2, CARRIES, LACKS),
        trio_record(3, LACKS, CARRIES),
    ]
    records += [
        record(start, frequency, "child")
        for start, frequency in {4: 0.0, 5: 0.0, 6: 0.2, 7: 0.02}.items()
    ]
    records += [
        record(8, sample="first"),
        record(8, sample="second"),
        record(9, sample="first"),
    ]
    impacts = {1: "HIGH", 6: "HIGH", 9: "LOW"}
    protein_changes = {4: "p.Ala41Thr", 5: "p.Ala41Gly", 20: "p.Ala41Thr"}
    consequences = [
        consequence(
            start,
            symbol="TWICE" if start in (2, 3) else "GENA",
            vep_impact=impacts.get(start, "MODERATE"),
        )
        | dict(ensembl_transcript_id="T1", hgvsp=protein_changes.get(start))
        for start in (*range(1, 10), 20)
    ]
    annotations = sources(
        spark,
        consequences=consequences,
        dbnsfp=[dbnsfp_row(4, "9_10"), dbnsfp_row(7, "1_10")],
        clinvar=[assertion(6), assertion(7, clin_sig=["Benign"]), assertion(20)],
        hgmd=[mutation(7)],
    )
    evidence_df = gather_evidence(
        table(spark, "vcf_records", records * 2),
        annotations,
        table(spark, "biospecimens", biospecimens),
    )
    assert values(
        classify_findings(evidence_df), "start", "criteria", "points", "evidence_class"
    ) == [
        (1, "PVS1,PS2,PM2", 13, "pathogenic"),
        (2, "PM2,PM3", 3, "uncertain"),
        (3, "PM2,PM3", 3, "uncertain"),
        (4, "PS1,PM2,PP3", 6, "likely_pathogenic"),
        (5, "PM2,PM5", 3, "uncertain"),
        (6, "PVS1,PP5_ClinVar,BA1", 4, "benign"),
        (7, "PP5_HGMD,BS1,BP4,BP6", -7, "benign"),
        *[(8, "PM2,PP1", 2, "uncertain")] * 2,
        (9, "PM2,BS4,BP7", -3, "likely_benign"),
    ]


def test_uncalled_genotype_is_never_pathogenic_and_clinvar_verdict_is_reported_separately(
    spark,
):
    records = [
        record(1, genotypes=[genotype(reads=None, calls=(-1, -1))]),
        *map(record, (2, 3, 4)),
    ]
    clin_sig_by_start = {
        1: ["Pathogenic"],
        2: ["Pathogenic"],
        3: ["Likely_pathogenic"],
        4: ["Pathogenic", "Benign"],
    }
    annotations = sources(
        spark,
        consequences=[consequence(1, vep_impact="HIGH"), *map(consequence, (2, 3, 4))],
        clinvar=[
            assertion(start, clin_sig=terms)
            for start, terms in clin_sig_by_start.items()
        ],
    )
    classified_df = classify_findings(
        gather_evidence(
            table(spark, "vcf_records", records),
            annotations,
            table(spark, "biospecimens"),
        )
    )
    assert values(
        classified_df, "start", "copies", "evidence_class", "clinvar_verdict"
    ) == [
        (1, 0, "uncertain", "pathogenic"),
        (2, 1, "likely_pathogenic", "pathogenic"),
        (3, 1, "likely_pathogenic", "likely_pathogenic"),
        (4, 1, "uncertain", "conflicting"),
    ]


def test_every_finding_is_classified_exactly_once(spark, data_dir):
    classified_rows = clinical_evidence_classes(spark, data_dir).collect()
    assert sorted(row[:5] for row in classified_rows) == sorted(
        row[:5] for row in run_query("FROM {{report_findings}}", data_dir)
    )
    assert all(row.evidence_class for row in classified_rows)
