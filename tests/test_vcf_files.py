"""Tests for reading plain, gzip and block gzip VCF files, whole and in splits. Malformed lines and files are synthetic."""

import gzip

import pytest
from pyspark.sql.functions import spark_partition_id

from genosieve import InputError, filter_variants, read_vcf, report_layout
from genosieve.jobs.quarantine import quarantine_lines
from genosieve.jobs.record_table import write_record_table
from genosieve.plans.folder import DataFolder
from genosieve.plans.sql import render_template
from genosieve.sources.vcf_files import VcfFiles
from tests.comparison import assert_same_rows, run_sql
from tests.rows import make_vcf_lines_df, values, vcf_header, vcf_line, vcf_text

LINES = [
    *vcf_header("S1"),
    *(vcf_line(n, info="NOTE=" + "é" * (n * n % 300)) for n in range(1, 120)),
    "",
    "a\rb\r",
]


def block_gzip(text: bytes) -> bytes:
    """Compress text into concatenated gzip members, ignoring line and character boundaries and ending with an empty member."""
    return b"".join(
        gzip.compress(text[offset : offset + 333])
        for offset in range(0, len(text) + 333, 333)
    )


def read_numbered_lines(spark, path, **options) -> list[tuple]:
    return values(
        VcfFiles.open(spark, path, **options).numbered_lines(), "line_no", "line"
    )


def test_reads_sample_ids_per_file(spark, tmp_path):
    family_lines = [
        *vcf_header("child", "father"),
        vcf_line(2, samples=["1|1:0,9:9", "./."]),
        vcf_line(9),
        "not a record",
    ]
    (tmp_path / "a.vcf").write_bytes(
        vcf_text([f"{line}\r" for line in (*vcf_header("S1"), vcf_line(1))])
    )
    (tmp_path / "b.vcf.gz").write_bytes(gzip.compress(vcf_text(family_lines)))
    (tmp_path / "later").mkdir()
    (tmp_path / "later" / "c.vcf.gz").write_bytes(
        block_gzip(vcf_text([*vcf_header(), vcf_line(3, samples=[])]))
    )
    records_df = read_vcf(spark, str(tmp_path)).selectExpr(
        "start", "genotypes.sample_id", "genotypes.calls"
    )
    assert values(records_df, "start", "sample_id", "calls") == [
        (0, ["S1"], [[0, 1]]),
        (1, ["child", "father"], [[1, 1], [-1, -1]]),
        (2, [], []),
    ]


def test_frequency_field_is_required_unless_disabled(spark, tmp_path):
    (tmp_path / "bare.vcf").write_bytes(vcf_text([vcf_header("S1")[-1], vcf_line(1)]))
    with pytest.raises(InputError, match="bare.vcf does not declare"):
        read_vcf(spark, str(tmp_path))
    assert read_vcf(spark, str(tmp_path), needs_frequency=False).count() == 1


def test_widens_info_field_types_across_files(spark, tmp_path):
    files = {
        "a.vcf": (
            ["DB,Number=0,Type=Flag", "MQ,Number=1,Type=Integer"],
            vcf_line(1, info="DB;MQ=60"),
        ),
        "b.vcf": (
            ["MQ,Number=.,Type=Float", "Gene.name,Number=1"],
            vcf_line(2, info="MQ=1.5,2;Gene.name=A,B"),
        ),
    }
    for name, (info_fields, line) in files.items():
        (tmp_path / name).write_bytes(
            vcf_text(
                [
                    *(f"##INFO=<ID={field}>" for field in info_fields),
                    *vcf_header("S1"),
                    line,
                ]
            )
        )
    records_df = read_vcf(spark, str(tmp_path), all_info=True)
    assert values(records_df, "start", "info_db", "info_mq", "info_gene_name") == [
        (0, True, [60.0], None),
        (1, False, [1.5, 2.0], "A,B"),
    ]
    assert (
        read_vcf(spark, str(tmp_path), info_keys=["MQ"]).schema
        == records_df.drop("info_db", "info_gene_name").schema
    )
    with pytest.raises(InputError, match="no file declares the INFO field.* XY"):
        read_vcf(spark, str(tmp_path), info_keys=["XY"])


def test_plain_text_preserves_line_numbers_across_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "4000"})
    (tmp_path / "a.vcf").write_bytes(vcf_text(LINES))
    assert read_numbered_lines(spark, tmp_path) == list(enumerate(LINES, start=1))


@pytest.mark.parametrize("compress", [gzip.compress, block_gzip])
def test_repartitions_large_gzip_file_and_preserves_line_numbers(
    spark, configure, tmp_path, compress
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    (tmp_path / "a b.vcf.gz").write_bytes(compress(vcf_text(LINES * 10)))
    lines_df = VcfFiles.open(spark, str(tmp_path), spread_bytes=300).lines
    assert lines_df.select(spark_partition_id()).distinct().count() > 4
    assert (
        read_numbered_lines(spark, tmp_path, spread_bytes=300)
        == read_numbered_lines(spark, tmp_path)
        == list(enumerate(LINES * 10, 1))
    )


@pytest.mark.parametrize(
    ("name", "content", "complaint"),
    [
        ("cut.vcf.gz", block_gzip(vcf_text(LINES))[:-100], "is damaged"),
        ("headless.vcf", vcf_text([vcf_line(1)]), "has no #CHROM line"),
        ("empty.vcf", b"", "has no #CHROM line"),
        ("_b.vcf", vcf_text(LINES), "has a name that Spark hides"),
        ("a.vcf.bgz", block_gzip(vcf_text(LINES)), "ends in .bgz"),
    ],
    ids=range(5),
)
def test_unreadable_file_raises_instead_of_being_skipped(
    spark, tmp_path, name, content, complaint
):
    (tmp_path / "good.vcf").write_bytes(vcf_text(LINES))
    (tmp_path / name).write_bytes(content)
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(InputError, match=f"{name} {complaint}"):
            read_vcf(spark, str(path), needs_frequency=False)


def test_directory_with_only_sidecar_files_raises_input_error(spark, tmp_path):
    for name in ("a.vcf.md5", "_SUCCESS", ".a.vcf.crc", "a.vcf.gz.tbi"):
        with pytest.raises(InputError, match="holds no file"):
            VcfFiles.open(spark, str(tmp_path))
        (tmp_path / name).touch()


@pytest.mark.parametrize("paths", [None, [], "", "/no/such/file.vcf"])
def test_missing_input_raises_input_error(spark, paths):
    with pytest.raises(InputError, match="VCF input"):
        VcfFiles.open(spark, paths)


def test_quarantines_invalid_lines(spark, tmp_path):
    invalid_lines = [
        vcf_line(0),
        vcf_line(2).replace("\t", " "),
        vcf_line(3).replace("\tA\t", "\tR\t"),
    ]
    lines_df = make_vcf_lines_df(
        spark,
        {1: [*vcf_header("S1"), vcf_line(1), "", *invalid_lines], 2: [vcf_line(4)]},
    )
    quarantined_rows = values(
        quarantine_lines(lines_df, f"{tmp_path}/lines"), "line", "reason"
    )
    expected_rows = zip(
        [*invalid_lines, vcf_line(4)],
        ["bad_position", "field_count", "bad_reference", "no_header"],
    )
    assert quarantined_rows == sorted(expected_rows)
    assert values(spark.read.parquet(f"{tmp_path}/lines/status=good"), "line") == [
        vcf_line(1)
    ]


def test_filtering_ingested_records_matches_reference_sql(spark, data_dir, tmp_path):
    data = DataFolder(spark, data_dir)
    records_df = write_record_table(data.lines, f"{tmp_path}/records").records
    assert records_df.schema.simpleString() == data.records.schema.simpleString()
    reference_sql = render_template(
        "WITH candidates AS {{delivered_carried}} SELECT {{report_columns}} FROM {{kept_candidates}}"
    )
    assert_same_rows(
        report_layout(filter_variants(records_df, data.sources)).toArrow(),
        run_sql(reference_sql, data_dir),
    )
