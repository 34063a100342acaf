"""Edge-case tests for column expressions."""

import math

import pytest
from pyspark.sql.functions import col, lit

from genosieve.functions import annotations, genotypes, variants, vcf
from genosieve.functions.statistics import log_factorial
from genosieve.functions.text import stringify_array_columns, to_number
from genosieve.sources.gene_lists import clean_gene_symbol


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over one column (default `x`) gives the expected outputs."""

    def assert_expression(expression, cases, input_type="string", column_name="x"):
        inputs, expected = zip(*(cases.items() if isinstance(cases, dict) else cases))
        df = spark.createDataFrame(
            [(value,) for value in inputs], f"{column_name} {input_type}"
        )
        assert [row[0] for row in df.select(expression).collect()] == list(expected)

    return assert_expression


def test_chromosome_name_strips_contig_prefix(check):
    standard = {
        "chr1": "1",
        "chr9": "9",
        "chr22": "22",
        "9": "9",
        "12": "12",
        "chrX": "X",
        "chrMT": "MT",
        "MT": "MT",
    }
    unusual = {
        "CHR7": "7",
        "Chrx": "x",
        "chrUn_ZQ900112v1": "900112v1",
        "chrVIR": "",
        "chr": "",
        "chrchr1": "1",
    }
    near_standard = {
        "chr1_alt": "1_alt",
        "chr9_alt": "9_alt",
        "chr/1": "1",
        "1chr2": "1chr2",
        " chr1": " chr1",
    }
    check(
        variants.chromosome_name("x"),
        standard | unusual | near_standard | {"": "", None: None},
    )


def test_karyotype_key_is_a_two_character_sort_key(check):
    sort_keys = {
        "1": "01",
        "10": "10",
        "M": "0M",
        "X": "2X",
        "y": "2y",
        "MT": "MT",
        "900112v1": "90",
        "": "00",
    }
    check(variants.karyotype_key(col("x")), sort_keys)


def test_single_alternate_allele_requires_exactly_one_allele(check):
    cases = [(["G"], "G"), ([], None), (["G", "T"], None), ([None], None), (None, None)]
    check(variants.single_alternate_allele("x"), cases, "array<string>")


def test_allele_fraction_is_null_when_undefined(check):
    defined = [([8, 2], 0.2), ([0, 7], 1.0), ([1, 3, 96], 0.75), ([2**31 - 1] * 2, 0.5)]
    undefined = [(depths, None) for depths in ([0, 0], [5], [], [None, 4], None)]
    check(genotypes.allele_fraction("x"), defined + undefined, "array<int>")


def test_heterozygous_bounds_are_inclusive(check):
    adjusted = genotypes.adjusted_calls(col("x"), lit([-1, -1]), 0.2)
    check(
        adjusted,
        {0.19: [0, 0], 0.2: [0, 1], 0.8: [0, 1], 0.81: [1, 1], None: [-1, -1]},
        "double",
    )


def test_is_carried_rejects_only_hom_ref_calls_when_fraction_is_null(check):
    cases = [
        ([0, 0], False),
        ([-1, -1], True),
        ([0], True),
        ([0, None], True),
        ([], True),
        (None, None),
    ]
    check(
        genotypes.is_carried(lit(None).cast("double"), col("x"), 0.2),
        cases,
        "array<int>",
    )


def test_alternate_copies_falls_back_to_calls_when_fraction_is_null(check):
    cases = [
        ([1, 0], 1),
        ([1], 1),
        ([1, 1, 1], 2),
        ([2, 2], 0),
        ([-1, None], 0),
        (None, 0),
    ]
    check(
        genotypes.alternate_copies(lit(None).cast("double"), col("x"), 0.2),
        cases,
        "array<int>",
    )


def test_damage_ratio_is_null_for_invalid_input(check):
    invalid = dict.fromkeys(["3_0", "0_0", "7", ".", "._.", "n_12", "NaN_4", "", None])
    check(
        annotations.damage_ratio("x"),
        {"5_8": 0.625, "0_4": 0.0, "9_6": 1.5, "6_8_1": 0.75} | invalid,
    )


def test_is_pathogenic_requires_exact_term_match(check):
    accepted = [
        (terms, True)
        for terms in (["Pathogenic"], [None, "Benign", "Likely_pathogenic"])
    ]
    rejected = [
        (terms, False)
        for terms in (
            ["Pathogenic/Likely_pathogenic"],
            ["pathogenic"],
            [None],
            [],
            None,
        )
    ]
    check(annotations.is_pathogenic(), accepted + rejected, "array<string>", "clin_sig")


def test_first_gene_splits_on_colon_or_pipe(check):
    check(
        annotations.first_gene("x"),
        {"A:1|B:2": "A", "A|B:2": "A", "A": "A", ":7|B": "", None: None},
    )


def test_clean_gene_symbol_strips_newlines_and_non_breaking_spaces(check):
    check(
        clean_gene_symbol("x"),
        {"GE\N{NO-BREAK SPACE}NA\n": "GENA", "gena ": "gena ", "\t": "\t", "": ""},
    )


def test_to_number_parses_only_decimal_and_scientific_notation(check):
    invalid = dict.fromkeys([".", "", "1d", "inf", "0x1p3", "1\n", "NaN"])
    check(to_number(col("x")), {"1e-05": 0.00001, ".5": 0.5, "-1": -1.0} | invalid)


def test_info_value_uses_first_exact_key_match(check):
    af_cases = {
        "AF=0.1,0.2": 0.1,
        "XAF=1;AF_X=1;AF=0.3;AF=0.4": 0.3,
        "AF;AF=1": None,
        "NOTE=AF=1": None,
        ".": None,
    }
    check(vcf.info_value(col("x"), "AF", "double"), af_cases)
    check(
        vcf.info_value(col("x"), "DB", "boolean"),
        {"DB": True, "A=1;DB=x": True, "DBX": False, "A=DB": False},
    )
    check(
        vcf.info_value(col("x"), "AC", "array<int>"),
        {"AC=1,.,x": [1, None, None], "AN=2": None},
    )


def test_array_columns_are_converted_to_strings(spark):
    arrays = [
        ([0, 1], ["PASS"]),
        ([1, 1], ["PASS", "q"]),
        ([0, None], [None]),
        ([0, 1, 1], []),
        (None, None),
    ]
    expected = [
        ("[0, 1]", "[PASS]"),
        ("[1, 1]", "[PASS, q]"),
        ("[0, null]", "[null]"),
        ("[0, 1, 1]", "[]"),
        (None, None),
    ]
    assert (
        stringify_array_columns(
            spark.createDataFrame(arrays, "a array<int>, b array<string>")
        ).collect()
        == expected
    )


def test_log_factorial_is_accurate_to_double_precision(check):
    numbers = (0, 1, 20, 21, 500, 10**10)
    check(
        log_factorial(col("x")),
        {n: pytest.approx(math.lgamma(n + 1), rel=1e-14) for n in numbers},
        "long",
    )
