"""Test annotated and merged VCF exports by reading the files back without Spark."""

import gzip

import pyarrow as pa
import pytest

from genosieve import FilterSettings
from genosieve.jobs.annotated_vcf import INFO_HEADER_LINES, write_annotated_vcfs
from genosieve.jobs.family_vcf import write_family_vcfs
from genosieve.sinks.text_files import _commit_staging_files, write_text_files
from tests.rows import (
    assertion,
    consequence,
    genotype,
    make_vcf_lines_df,
    mutation,
    record,
    sources,
    table,
    values,
    vcf_header,
    vcf_line,
)


def read_gzip_lines(path) -> list[str]:
    return gzip.decompress(path.read_bytes()).decode().split("\n")[:-1]


def test_annotated_vcf_preserves_header_and_lines(spark, tmp_path):
    *meta_lines, column_header = vcf_header("S1")
    common_af_info = "gnomad_3_1_1_AF=0.3"
    input_lines = [
        *meta_lines,
        f"{column_header}\r",
        vcf_line(2, info=common_af_info),
        "",
        "made-up bad line",
        f"{vcf_line(1)}\r",
    ]
    lines_by_file = {
        7: [*input_lines, "# a late comment", vcf_line(3)],
        8: [column_header, vcf_line(1)],
        9: vcf_header(),
    }
    annotations = sources(
        spark,
        consequences=[
            consequence(1, symbol="B;é", vep_impact="HIGH"),
            consequence(1),
            consequence(2, symbol=""),
        ],
        clinvar=[assertion(1)] * 2,
        hgmd=[mutation(2)],
    )
    write_annotated_vcfs(
        make_vcf_lines_df(spark, lines_by_file),
        annotations,
        str(tmp_path),
        FilterSettings(known_sources="clinvar"),
    )
    assert read_gzip_lines(tmp_path / "7.vcf.gz") == [
        *(*meta_lines, *INFO_HEADER_LINES, column_header),
        vcf_line(2, info=f"{common_af_info};IMPACT=MODERATE"),
        vcf_line(1, info="GENES=B__,GENA;IMPACT=HIGH;KNOWN=clinvar;DELETERIOUS"),
        *("# a late comment", vcf_line(3)),
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "7.vcf.gz",
        "9.vcf.gz",
        "files.parquet",
    ]
    manifest = values(
        spark.read.parquet(f"{tmp_path}/files.parquet"), "file_id", "name", "reason"
    )
    assert manifest == [
        (7, "7.vcf.gz", None),
        (8, None, "no_frequency_field"),
        (9, "9.vcf.gz", None),
    ]


def test_writes_one_sorted_vcf_and_pedigree_per_family(spark, tmp_path):
    biospecimens = [
        dict(
            biospecimen_id="child",
            family_id=1,
            father_id="unsequenced",
            mother_id="Mum",
            sex="male",
            affected=True,
        ),
        dict(biospecimen_id="Mum", family_id=1, sex="female", affected=False),
        *(
            dict(biospecimen_id=sample, family_id=n)
            for sample, n in dict(unsequenced=1, alone=2, a=3, b=3).items()
        ),
    ]
    records = [
        record(
            5, contig_name="chr10", genotypes=[genotype("child", None, (1, -1), None)]
        ),
        record(9, contig_name="chr2", sample="child"),
        *(
            record(
                9,
                contig_name="chr2",
                genotypes=[genotype("Mum", (n, 20), depth=n + 20)],
            )
            for n in (0, 15)
        ),
        record(1, sample="alone"),
        *(record(1, sample=sample, reads=(20, 0)) for sample in "ab"),
    ]
    write_family_vcfs(
        table(spark, "vcf_records", records),
        table(spark, "biospecimens", biospecimens),
        str(tmp_path),
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "1.ped",
        "1.vcf.gz",
        "3.ped",
        "3.vcf.gz",
    ]
    assert [
        line.split("\t") for line in read_gzip_lines(tmp_path / "1.vcf.gz")[3:]
    ] == [
        "#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT Mum child".split(),
        "chr2 9 . A G . . . GT:DP 0/1:35 0/1:20".split(),
        "chr10 5 . A G . . . GT:DP ./.:. 1/.:.".split(),
    ]
    assert read_gzip_lines(tmp_path / "3.vcf.gz")[-1].endswith("FORMAT\ta\tb")
    assert (
        tmp_path / "1.ped"
    ).read_text() == "1\tMum\t0\t0\t2\t1\n1\tchild\tunsequenced\tMum\t1\t2\n"


def test_family_export_makes_no_per_file_jvm_calls(spark, monkeypatch, tmp_path):
    client = spark.sparkContext._gateway._gateway_client
    call_counts = {}
    original_send_command = client.send_command

    def spy_send_command(command, *args, **kwargs):
        call_counts[num_families] += command.startswith("c")
        return original_send_command(command, *args, **kwargs)

    for num_families in (2, 502):
        sample_indices = range(2 * num_families)
        biospecimens_df = table(
            spark,
            "biospecimens",
            (dict(biospecimen_id=f"S{n}", family_id=n // 2) for n in sample_indices),
        )
        records_df = table(
            spark,
            "vcf_records",
            (record(n + 1, sample=f"S{n}") for n in sample_indices),
        )
        call_counts[num_families], output_dir = 0, tmp_path / str(num_families)
        with monkeypatch.context() as patch:
            patch.setattr(client, "send_command", spy_send_command)
            write_family_vcfs(records_df, biospecimens_df, str(output_dir))
        assert len(list(output_dir.iterdir())) == 2 * num_families
        starts = [
            int(line.split("\t")[1])
            for n in range(num_families)
            for line in read_gzip_lines(output_dir / f"{n}.vcf.gz")[4:]
        ]
        assert starts == [n + 1 for n in sample_indices]
    assert call_counts[2] > 0 and call_counts[502] - call_counts[2] < 500


@pytest.mark.parametrize("is_mounted", [True, False])
def test_text_files_match_across_filesystems_and_are_never_overwritten(
    spark, configure, tmp_path, is_mounted
):
    configure({"fs.viewfs.mounttable.exports.link./all": tmp_path.as_uri()})
    output_uri = f"{f'file:{tmp_path}' if is_mounted else 'viewfs://exports/all'}/out 1"
    input_rows = [("a.txt", 2, "é"), ("a.txt", 1, ""), ("sub/b %41.txt", 1, "x")]
    lines_df = spark.createDataFrame(input_rows, "name string, place int, line string")
    file_names_df = lines_df.select("name").distinct()
    write_text_files(lines_df, file_names_df, ["place"], output_uri, compressed=False)
    with pytest.raises(FileExistsError):
        write_text_files(lines_df, file_names_df, ["place"], output_uri)
    output_dir = tmp_path / "out 1"
    actual = {
        str(path.relative_to(output_dir)): path.read_bytes().decode()
        for path in output_dir.rglob("[!.]*")
        if path.is_file()
    }
    assert actual == {"a.txt": "\né\n", "sub/b %41.txt": "x\n"}


def test_retried_task_commits_only_remaining_staging_files(tmp_path):
    staging_dir = tmp_path / ".drafts"
    staging_dir.mkdir()
    for key in "12":
        (staging_dir / key).write_text(key)
    files = pa.record_batch({"name": ["a", "b"], "key": ["1", "2"]})
    for attempt_batch in (files.slice(0, 1), files):
        assert [
            len(batch)
            for batch in _commit_staging_files(str(staging_dir), iter([attempt_batch]))
        ] == [0]
    assert [(tmp_path / name).read_text() for name in "ab"] == ["1", "2"]
