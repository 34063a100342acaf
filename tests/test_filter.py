"""Test the variant filter rules with one row per case. Rows are identified by their genomic position."""

import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, lit

from genosieve import (
    AnnotationPaths,
    FilterSettings,
    InputError,
    SettingsError,
    filter_variants,
    report_layout,
)
from genosieve.operators.annotation import build_annotation
from genosieve.operators.calls import carried_calls, prepare_variants
from genosieve.operators.filtering import filter_deleterious_calls
from genosieve.operators.screens import VariantScreen
from genosieve.schema import (
    CLINVAR_COLUMNS,
    GNOMAD_FREQUENCY,
    HGMD_COLUMNS,
    REPORT_COLUMNS,
)
from genosieve.sources.annotations import SMALL_GENE_LIST_THRESHOLD, MAX_LITERALS
from genosieve.sources.tables import snake_case_columns
from tests.rows import (
    assertion,
    consequence,
    genotype,
    mutation,
    dbnsfp_row,
    record,
    sources,
    table,
    values,
)

CONSEQUENCES = [consequence(start) for start in range(1, 20)]
COMMON_AF = 0.3


def kept(spark, records, settings=FilterSettings(), genes=None, **annotation_rows):
    """Return the filtered records. Positions 1 to 19 have a default consequence unless `consequences` is passed."""
    symbols_df = (
        None
        if genes is None
        else spark.createDataFrame([(gene,) for gene in genes], "symbol string")
    )
    annotations = sources(spark, **{"consequences": CONSEQUENCES} | annotation_rows)
    return filter_variants(
        table(spark, "vcf_records", records), annotations, settings, symbols_df
    )


def test_keeps_variants_with_frequency_strictly_below_threshold_or_missing(spark):
    frequencies = {1: 0.00009, 2: 0.0001, 3: None, 4: -1.0, 5: math.nan}
    records = [record(start, frequency) for start, frequency in frequencies.items()]
    records += [
        record(6, info_gnomad_3_1_1_af=None),
        record(7, info_gnomad_3_1_1_af=[]),
    ]
    filtered_df = kept(spark, records)
    assert values(filtered_df, "start", "max_gnomad_topmed") == [
        (1, 0.00009),
        (3, 0.0),
        (4, 0.0),
        (6, 0.0),
        (7, 0.0),
    ]


def test_damage_bounds_are_inclusive_and_missing_ratio_passes(spark):
    damage_pred_counts = {1: "4_10", 2: "5_10", 3: "10_10", 4: "9_6", 5: "3_0", 6: None}
    filtered_df = kept(
        spark,
        map(record, range(1, 8)),
        dbnsfp=[dbnsfp_row(*item) for item in damage_pred_counts.items()],
    )
    assert values(filtered_df, "start") == [2, 3, 5, 6, 7]


def test_keeps_known_variants_regardless_of_frequency_and_damage(spark):
    filtered_df = kept(
        spark,
        [record(start, COMMON_AF) for start in range(1, 8)],
        dbnsfp=[dbnsfp_row(start, "0_9") for start in range(1, 8)],
        clinvar=[
            assertion(1),
            assertion(2, clin_sig=["Benign"]),
            assertion(3, name=None),
        ],
        hgmd=[
            mutation(4, variant_class="DM?"),
            mutation(5, variant_class="DFP"),
            mutation(6, id=None),
        ],
    )
    assert values(filtered_df, "start", "variation_id", "hgmd_id") == [
        (1, "A1", None),
        (4, None, "H4"),
    ]


def test_drops_ineligible_records_even_for_known_variants(spark):
    records = [
        record(1, reads=[19, 1]),
        record(2, split_from_multi_allelic=True),
        record(3, split_from_multi_allelic=None),
        record(4, alternate_alleles=["G", "T"]),
        record(5, genotypes=[genotype(reads=[20, 0]), genotype("S2")]),
        record(6, genotypes=[]),
        record(7, reference_allele="a"),
        record(8),
        record(9, genotypes=[genotype(reads=None, calls=[-1, -1])]),
    ]
    consequences = [
        consequence(start, original_canonical=start != 8) for start in range(1, 10)
    ]
    filtered_df = kept(
        spark, records, consequences=consequences, clinvar=map(assertion, range(1, 10))
    )
    assert values(filtered_df, "start", "adjusted_calls") == [(9, [-1, -1])]


def test_duplicate_join_keys_multiply_output_rows(spark):
    duplicate_annotations = dict(
        consequences=[consequence(1)] * 3,
        dbnsfp=[dbnsfp_row(1, "1_1")] * 5,
        hgmd=[mutation(1)] * 7,
    )
    assert (
        kept(spark, [record(1)] * 2, **duplicate_annotations).count() == 2 * 3 * 5 * 7
    )


@pytest.mark.parametrize("other_genes", [0, SMALL_GENE_LIST_THRESHOLD, MAX_LITERALS])
def test_database_entry_matches_only_if_its_gene_is_in_gene_list(spark, other_genes):
    filtered_df = kept(
        spark,
        [*(record(start, COMMON_AF) for start in range(1, 5)), record(5), record(6)],
        genes=[
            *(f"OTHER{i}" for i in range(other_genes)),
            "GENA",
            "GENB",
            "GENA",
            "it's\\${é}",
            None,
        ],
        consequences=[*CONSEQUENCES[:5], consequence(6, symbol="GENC")],
        clinvar=[
            assertion(1, geneinfo="GENB:2|GENC:3"),
            assertion(2, geneinfo="GENC:3|GENA:1"),
        ],
        hgmd=[mutation(3), mutation(4, symbol="gena"), mutation(5, symbol=None)],
    )
    assert values(filtered_df, "start", "variation_id", "hgmd_id") == [
        (1, "A1", None),
        (3, None, "H3"),
        (5, None, None),
    ]


def test_empty_gene_list_returns_no_rows(spark):
    assert kept(spark, [record(1)], genes=[]).isEmpty()


@pytest.mark.parametrize(
    "names, starts, absent",
    [
        ("Clinvar HGMD", [1, 2], ()),
        (["CLINVAR"], [1], HGMD_COLUMNS),
        (["hgmd", "HGMD"], [2], CLINVAR_COLUMNS),
        ([], [], CLINVAR_COLUMNS + HGMD_COLUMNS),
    ],
)
def test_uses_only_configured_known_sources(spark, names, starts, absent):
    records = [record(1, COMMON_AF), record(2, COMMON_AF)]
    settings = FilterSettings(known_sources=names)
    report_df = report_layout(
        kept(spark, records, settings, clinvar=[assertion(1)], hgmd=[mutation(2)])
    )
    assert report_df.columns == [
        "file_id",
        *(name for name in REPORT_COLUMNS if name not in absent),
    ]
    assert values(report_df, "start") == starts


def test_saturated_screen_does_not_change_results(spark):
    annotations = sources(
        spark, consequences=CONSEQUENCES, clinvar=map(assertion, range(10, 500))
    )
    saturated_screen = VariantScreen.of(annotations.clinvar, size=1)
    calls_df = carried_calls(
        table(
            spark, "vcf_records", [record(start, COMMON_AF) for start in range(5, 13)]
        )
    )
    assert saturated_screen.apply(calls_df).count() == 8
    assert values(
        filter_deleterious_calls(
            calls_df, replace(build_annotation(annotations), known=saturated_screen)
        ),
        "start",
    ) == [10, 11, 12]


@pytest.mark.parametrize("position_type", ["int", "string"])
def test_accepts_sources_with_other_position_and_flag_types(spark, position_type):
    annotations = sources(spark, consequences=[consequence(1)], hgmd=[mutation(1)])
    cast_annotations = annotations.map(
        lambda _, df: df.withColumn("start", col("start").cast(position_type))
    )
    string_flag_annotations = replace(
        cast_annotations,
        consequences=cast_annotations.consequences.withColumn(
            "original_canonical", lit("true")
        ),
    )
    assert (
        filter_variants(
            table(spark, "vcf_records", [record(1, COMMON_AF)]), string_flag_annotations
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "value", ["array(0.25D, 0.5D)", "array('0.25')", "0.25D", "0.25F", "'0.25'"]
)
def test_accepts_array_or_scalar_frequency(spark, value):
    records_df = table(spark, "vcf_records", [record(1)]).withColumn(
        GNOMAD_FREQUENCY, expr(value)
    )
    assert values(prepare_variants(records_df), GNOMAD_FREQUENCY) == [0.25]


def test_camel_case_columns_are_renamed_recursively(spark):
    flat_schema = "contigName string, splitFromMultiAllelic boolean, INFO_gnomad_3_1_1_AF double, UK10K_AF double"
    nested_schema = "DamagePredCount string, genotypes array<struct<sampleId: string, alleleDepths: array<int>>>"
    df = spark.createDataFrame(
        [("chr1", False, 0.5, 0.1, "1_2", [("S1", [3, 4])])],
        f"{flat_schema}, {nested_schema}",
    )
    assert snake_case_columns(df).first().asDict(recursive=True) == {
        **dict(
            contig_name="chr1",
            split_from_multi_allelic=False,
            info_gnomad_3_1_1_af=0.5,
            uk10k_af=0.1,
        ),
        **dict(
            damage_pred_count="1_2",
            genotypes=[dict(sample_id="S1", allele_depths=[3, 4])],
        ),
    }


@pytest.mark.parametrize(
    "setting",
    [
        dict(known_sources=["OMIM"]),
        dict(max_frequency=-1),
        dict(max_frequency=math.nan),
        dict(min_damage=0.9, max_damage=0.8),
        dict(min_fraction=1.5),
        dict(frequency_columns=()),
    ],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(SettingsError):
        FilterSettings(**setting)


def test_error_names_missing_frequency_column_or_database(spark):
    records_df = table(spark, "vcf_records")
    with pytest.raises(InputError, match=GNOMAD_FREQUENCY):
        filter_variants(records_df.drop(GNOMAD_FREQUENCY), sources(spark))
    with pytest.raises(InputError, match="hgmd"):
        filter_variants(records_df, replace(sources(spark), hgmd=None))


def test_reads_only_required_sources_in_configured_formats(spark, tmp_path):
    annotations = sources(
        spark,
        consequences=[consequence(1)],
        dbnsfp=[dbnsfp_row(1, "1_2")],
        clinvar=[assertion(1)],
    )
    annotations.consequences.write.orc(f"{tmp_path}/consequences")
    annotations.dbnsfp.write.parquet(f"{tmp_path}/dbnsfp")
    annotations.clinvar.drop("clin_sig").write.parquet(f"{tmp_path}/clinvar")
    paths = AnnotationPaths(
        *(f"{tmp_path}/{name}" for name in annotations.tables()),
        formats={"consequences": "orc"},
    )

    loaded_tables = paths.read(spark, known_sources=()).tables()
    assert {name: df.count() for name, df in loaded_tables.items()} == {
        "consequences": 1,
        "dbnsfp": 1,
    }
    with pytest.raises(InputError, match="clinvar lacks .* clin_sig"):
        paths.read(spark, ["clinvar"])
    with pytest.raises(InputError, match="cannot read the hgmd table"):
        paths.read(spark, ["hgmd"])
