"""Tests for reports and exports, reading the output files back without Spark."""

import csv
import datetime
import gzip
from pathlib import Path

import pytest

from genosieve import (
    AnnotationPaths,
    InputError,
    SettingsError,
    write_all_gene_reports,
    write_gene_list_reports,
)
from genosieve.cli import main
from genosieve.plans import reports
from genosieve.plans.catalogue import PLANS
from genosieve.schema import REPORT_COLUMNS
from genosieve.sinks.reports import write_file_reports
from genosieve.sinks.sites_vcf import HEADER_LINES
from genosieve.sinks.text_files import write_text_files
from tests.rows import (
    assertion,
    consequence,
    mutation,
    dbnsfp_row,
    record,
    sources,
    values,
    vcf_header,
    vcf_line,
    vcf_text,
    write_data_dir,
)

RUN_OPTIONS = dict(basename="run", run_date=datetime.date(2024, 5, 6))
CHROMOSOMES = ["1", "2", "M", "10", "X", "MT"]
# Synthetic disease name covering TSV quoting, escaping and encoding edge cases.
DISEASE = ' "Ödem",\tearly\nonset\\ '
COMMON_AF_INFO = "gnomad_3_1_1_AF=0.3"


@pytest.fixture(scope="module")
def annotation(spark, tmp_path_factory) -> AnnotationPaths:
    annotation_dir = tmp_path_factory.mktemp("annotation")
    consequences = [
        consequence(start, chromosome=name) for name in CHROMOSOMES for start in (9, 10)
    ]
    annotation_sources = sources(
        spark,
        consequences=[*consequences, consequence(11, symbol="GENB"), consequence(12)],
        dbnsfp=[dbnsfp_row(12, "4_10")],
        clinvar=[assertion(10)],
        hgmd=[mutation(9, phen=DISEASE)],
    )
    for name, df in annotation_sources.tables().items():
        df.write.parquet(f"{annotation_dir}/{name}")
    return AnnotationPaths(
        *(f"{annotation_dir}/{name}" for name in annotation_sources.tables())
    )


def deliver(directory: Path, files: dict[str, list[str]]) -> str:
    directory.mkdir()
    for name, lines in files.items():
        (directory / name).write_bytes(
            gzip.compress(vcf_text(lines)) if name.endswith(".gz") else vcf_text(lines)
        )
    return str(directory)


def read_report(path: Path) -> list[list[str]]:
    with gzip.open(path, "rt", encoding="utf-8", newline="") as file:
        return list(csv.reader(file, delimiter="\t"))


def collect_file_outcomes(run) -> dict[str, str]:
    return {
        Path(file.file_id).name: file.report or file.reason
        for file in run.files.collect()
    }


def sort_key(chromosome: str) -> str:
    return chromosome.rjust(2, "2" if chromosome in ("X", "Y", "x", "y") else "0")[:2]


def test_each_file_gets_sorted_report_or_rejection_reason(
    spark, annotation, tmp_path, caplog
):
    unsorted_lines = [
        vcf_line(start, f"chr{name}")
        for start in (10, 9)
        for name in reversed(CHROMOSOMES)
    ]
    files = {
        "first.vcf": [
            *vcf_header("S1"),
            *unsorted_lines,
            vcf_line(11) + "\tone field too many",
        ],
        "again [2].vcf.gz": [
            *vcf_header("S1"),
            vcf_line(10, info=COMMON_AF_INFO),
            vcf_line(11, info=COMMON_AF_INFO),
        ],
        "nothing_kept.vcf": [*vcf_header("../S2"), vcf_line(11, info=COMMON_AF_INFO)],
        "nothing_called.vcf": [
            *vcf_header("S3"),
            vcf_line(9, samples=["0/0:20,0:20"]),
            vcf_line(9, "chr7"),
        ],
        "no_frequency.vcf": [vcf_header("S4")[-1], vcf_line(9)],
        "no_columns.vcf": [*vcf_header()[:-1], vcf_line(9)],
        "empty.vcf": [],
        "first.vcf.idx": [*vcf_header("S5"), vcf_line(9)],
    }
    output_dir = tmp_path / "my reports"
    run = write_all_gene_reports(
        spark,
        deliver(tmp_path / "vcf", files),
        annotation,
        str(output_dir),
        **RUN_OPTIONS,
    )

    outcomes = collect_file_outcomes(run)
    assert {name: Path(outcome).name for name, outcome in outcomes.items()} == {
        "first.vcf": "2024-05-06_run_S1.tsv.gz",
        "again%20%5B2%5D.vcf.gz": "2024-05-06_run_S1.tsv.gz",
        "nothing_kept.vcf": "2024-05-06_run_.._S2.tsv.gz",
        "nothing_called.vcf": "2024-05-06_run_unknown.tsv.gz",
        "no_frequency.vcf": "no_frequency_field",
        "no_columns.vcf": "no_header",
        "empty.vcf": "no_header",
    }
    assert "no_frequency.vcf: no_frequency_field" in caplog.text
    assert sorted(
        len(read_report(path)) - 1 for path in output_dir.glob("*/*.tsv.gz")
    ) == [0, 0, 1, 12]
    header, *rows = read_report(output_dir / outcomes["first.vcf"])
    assert header == list(REPORT_COLUMNS)
    assert [row[:2] for row in rows] == [
        [name, start] for name in CHROMOSOMES for start in ("9", "10")
    ]
    first_row = dict(zip(header, rows[0], strict=True))
    assert [first_row[name] for name in ("phen", "ad", "dp", "variation_id")] == [
        DISEASE,
        "[10, 10]",
        "20",
        "-",
    ]
    assert run.rows.count() == 13 and (output_dir / "_SUCCESS").exists()


def test_gene_list_reports_filter_to_listed_genes_and_omit_sample_from_filename(
    spark, annotation, tmp_path
):
    gene_list_path = tmp_path / "genes.txt"
    gene_list_path.write_text("GENB\N{NO-BREAK SPACE}\r\ngena\n\n", encoding="utf-8")
    files = {
        "a.vcf": [*vcf_header("S1"), vcf_line(9), vcf_line(11)],
        "b.vcf": vcf_header("S1"),
    }
    vcf_dir = deliver(tmp_path / "vcf", files)
    output_dir = tmp_path / "out"
    outcomes = collect_file_outcomes(
        write_gene_list_reports(
            spark,
            str(gene_list_path),
            vcf_dir,
            annotation,
            str(output_dir),
            **RUN_OPTIONS,
        )
    )
    assert [Path(report).name for report in outcomes.values()] == [
        "2024-05-06_run.tsv.gz"
    ] * 2
    starts = {
        name: [row[1] for row in read_report(output_dir / report)[1:]]
        for name, report in outcomes.items()
    }
    assert starts == {"a.vcf": ["11"], "b.vcf": []}


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_gene_list_report_keeps_common_known_variants(
    spark, annotation, configure, tmp_path, broadcast_threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    (tmp_path / "genes.txt").write_text("GENA\n")
    vcf_dir = deliver(
        tmp_path / "vcf",
        {
            "a.vcf": [
                *vcf_header("S1"),
                *(vcf_line(n, info=COMMON_AF_INFO) for n in (10, 12)),
            ]
        },
    )
    run = write_gene_list_reports(
        spark, f"{tmp_path}/genes.txt", vcf_dir, annotation, f"{tmp_path}/out"
    )
    assert values(run.rows, "variation_id") == ["A10"]


def test_run_fails_fast_on_invalid_inputs_or_settings(spark, annotation, tmp_path):
    vcf_dir = deliver(tmp_path / "vcf", {"a.vcf": vcf_header("S1")})
    output_dir = f"{tmp_path}/out"
    with pytest.raises(InputError, match="gene list"):
        write_gene_list_reports(
            spark, f"{tmp_path}/genes.txt", vcf_dir, annotation, output_dir
        )
    with pytest.raises(InputError, match="dbnsfp"):
        write_all_gene_reports(
            spark, vcf_dir, AnnotationPaths(annotation.consequences, None), output_dir
        )
    with pytest.raises(SettingsError, match="base name"):
        write_all_gene_reports(
            spark, vcf_dir, annotation, output_dir, basename="../run"
        )
    with pytest.raises(InputError, match="not empty"):
        write_all_gene_reports(spark, vcf_dir, annotation, vcf_dir)
    assert not Path(output_dir).exists()


def test_hidden_corrupt_and_unsupported_files_are_reported_as_rejected(
    spark, annotation, tmp_path
):
    lines = [*vcf_header("S1"), *(vcf_line(9, info=f"N={i}") for i in range(20_000))]
    vcf_dir = deliver(
        tmp_path / "vcf",
        {name: lines[:4] for name in ("good.vcf.gz", "_b.vcf", ".c.vcf")},
    )
    deliver(tmp_path / "vcf" / "_later", {"d.vcf": lines[:4]})
    # Deliberately corrupt gzip files: truncated after many valid lines, bad checksum, and not compressed at all.
    compressed = gzip.compress(vcf_text(lines))
    corrupt_files = {
        "cut [1].vcf.gz": compressed[:-50],
        "sum.vcf.gz": compressed[:-8] + bytes(8),
        "plain.vcf.gz": vcf_text(lines),
    }
    for name, content in (corrupt_files | {"e.vcf.bgz": compressed}).items():
        Path(vcf_dir, name).write_bytes(content)
    run = write_all_gene_reports(
        spark, vcf_dir, annotation, f"{tmp_path}/out", **RUN_OPTIONS
    )
    assert {
        name: Path(outcome).name for name, outcome in collect_file_outcomes(run).items()
    } == {
        "good.vcf.gz": "2024-05-06_run_S1.tsv.gz",
        **dict.fromkeys(("_b.vcf", ".c.vcf", "_later"), "hidden_name"),
        **dict.fromkeys(
            ("cut%20%5B1%5D.vcf.gz", "sum.vcf.gz", "plain.vcf.gz"), "unreadable"
        ),
        "e.vcf.bgz": "no_codec",
    }
    assert run.rows.count() == 1


def test_report_filename_is_truncated_only_when_over_byte_limit(
    spark, annotation, tmp_path
):
    samples = ["a" * 200, "b" * 233, "b" * 234, "样" * 80, "x" + "样" * 80]
    files = {
        f"{'é' * 100}{n}.vcf": [*vcf_header(sample), vcf_line(9)]
        for n, sample in enumerate(samples)
    }
    run = write_all_gene_reports(
        spark,
        deliver(tmp_path / "vcf", files),
        annotation,
        f"{tmp_path}/out",
        **RUN_OPTIONS,
    )
    outcomes = run.files.sort("file_id").collect()
    assert [(file.sample, file.shortened) for file in outcomes] == list(
        zip(samples, [False, False, True, True, True])
    )
    for file in outcomes:
        name = Path(file.report).name
        assert (
            250 < len(name.encode()) <= 255
            if file.shortened
            else name == f"2024-05-06_run_{file.sample}.tsv.gz"
        )
        assert file.sample[:60] in name and "\N{REPLACEMENT CHARACTER}" not in name
        assert len(read_report(tmp_path / "out" / file.report)) == 2


def test_file_io_uses_session_hadoop_filesystem_config(
    spark, annotation, configure, tmp_path
):
    configure({"fs.viewfs.mounttable.reports.link./all": tmp_path.as_uri()})
    deliver(tmp_path / "vcf", {"a.vcf.gz": [*vcf_header("S1"), vcf_line(9)]})
    run = write_all_gene_reports(
        spark,
        "viewfs://reports/all/vcf",
        annotation,
        "viewfs://reports/all/out",
        **RUN_OPTIONS,
    )
    assert (
        len(read_report(tmp_path / "out" / collect_file_outcomes(run)["a.vcf.gz"])) == 2
    )


def test_report_compressed_in_parallel_is_single_sorted_file_with_one_header(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
            "spark.sql.files.maxRecordsPerFile": "3",
        }
    )
    df = spark.range(1003).selectExpr(
        "int(id < 3) AS file_id", "'1' AS chromosome", "least(1003 - id, 400) AS start"
    )
    report_names_df = spark.createDataFrame(
        [(0, "large.tsv.gz"), (1, "small.tsv.gz")], "file_id int, report string"
    )
    write_file_reports(df, report_names_df, ["start"], str(tmp_path))

    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "large.tsv.gz",
        "small.tsv.gz",
    ]
    assert read_report(tmp_path / "small.tsv.gz") == [["start"], *[["400"]] * 3]
    expected = [["start"], *([str(min(start, 400))] for start in range(1, 1001))]
    assert read_report(tmp_path / "large.tsv.gz") == expected
    assert (
        list(map(list, spark.read.text(f"{tmp_path}/large.tsv.gz").collect()))
        == expected
    )


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    lines_df = spark.range(100).selectExpr(
        "'a.gz' AS name", "id", "if(id < 99, 'text', raise_error('made up')) AS line"
    )
    with pytest.raises(Exception, match="made up"):
        write_text_files(
            lines_df, lines_df.select("name").distinct(), ["id"], str(tmp_path)
        )
    assert not [path for path in tmp_path.iterdir() if not path.name.startswith(".")]


def test_cohort_report_is_sorted_and_matches_returned_rows(
    spark, configure, awkward_dir, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = reports.sorted_cohort_report(
        spark, awkward_dir, str(tmp_path), "all"
    ).drop("sort_rank", "sort_key")
    (report_dir,) = tmp_path.glob("????-??-??_all.tsv.gz")
    parts = [read_report(path) for path in sorted(report_dir.glob("part-*.gz"))]
    assert len(parts) > 1 and all(part[0] == result_df.columns for part in parts)

    rows = [row for part in parts for row in part[1:]]
    sort_keys = [(sort_key(row[1]), int(row[2])) for row in rows]
    assert sort_keys == sorted(sort_keys)
    stringified_df = result_df.selectExpr(
        *(f"coalesce(string({name}), '-')" for name in result_df.columns)
    )
    assert sorted(rows) == sorted(map(list, stringified_df.collect()))


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_each_sites_export_part_file_is_valid_vcf(
    request, spark, configure, tmp_path, folder
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = reports.vcf_sites_export(
        spark, request.getfixturevalue(folder), f"{tmp_path}/sites"
    )
    parts = [
        path.read_text(encoding="utf-8").splitlines()
        for path in sorted(tmp_path.glob("sites/part-*"))
    ]
    assert parts and all(tuple(part[:3]) == HEADER_LINES for part in parts)

    lines = [line for part in parts for line in part[3:]]
    sort_keys = [
        (sort_key(contig[3:]), int(start))
        for contig, start, _ in (line.split("\t", 2) for line in lines)
    ]
    assert sort_keys == sorted(sort_keys)
    assert sorted(lines) == values(result_df, "line")


@pytest.mark.usefixtures("configure")
class TestCommandLine:
    def test_report_accepts_threshold_and_database_options(
        self, annotation, tmp_path, capsys
    ):
        lines = [
            vcf_line(9, info=COMMON_AF_INFO),
            vcf_line(11, info="topmed_AF=0.3"),
            vcf_line(12, info="topmed_AF=0.01"),
        ]
        vcf_dir = deliver(tmp_path / "vcf", {"a.vcf": [*vcf_header("S1"), *lines]})
        table_args = [
            f"--{name}={getattr(annotation, name)}"
            for name in ("consequences", "dbnsfp", "clinvar")
        ]
        filter_args = [
            "--known",
            "Clinvar",
            "--maf",
            "0.05",
            "--dpc-l",
            "0.4",
            "--with-topmed",
        ]
        assert (
            main(
                [
                    "report",
                    "--vcf",
                    vcf_dir,
                    "--output-dir",
                    f"{tmp_path}/out",
                    *table_args,
                    *filter_args,
                ]
            )
            == 0
        )
        header, *rows = read_report(
            tmp_path / "out" / capsys.readouterr().out.split()[-1]
        )
        assert header[-1] == "conditions" and [row[1] for row in rows] == ["12"]

    def test_invalid_input_prints_error_and_returns_exit_code_2(self, tmp_path, capsys):
        assert (
            main(
                [
                    "report",
                    "--vcf",
                    f"{tmp_path}/gone.vcf",
                    "--output-dir",
                    str(tmp_path),
                ]
            )
            == 2
        )
        assert "gone.vcf" in capsys.readouterr().err

    def test_plans_are_listed_with_descriptions(self, capsys):
        assert main(["plans"]) == 0
        assert capsys.readouterr().out.splitlines()[::2] == list(PLANS)

    def test_run_writes_plan_result_and_persisted_output(
        self, spark, awkward_dir, tmp_path
    ):
        path_args = [
            "--data-dir",
            awkward_dir,
            "--result",
            f"{tmp_path}/result",
            "--output",
            f"{tmp_path}/records",
        ]
        assert main(["run", "vcf_records_load", *path_args]) == 0
        loaded_count = sum(values(spark.read.parquet(f"{tmp_path}/result"), "records"))
        assert loaded_count == spark.read.parquet(f"{tmp_path}/records").count() > 0
        assert main(["run", "sex_check", *path_args]) == 2

    def test_run_accepts_threshold_gene_and_study_options_and_prints_output_path(
        self, spark, tmp_path, capsys
    ):
        study_by_sample = {"S1": "first", "S2": "first", "S3": "second"}
        data_dir = write_data_dir(
            tmp_path,
            vcf_records=[
                record(1, 0.001),
                record(2, sample="S2"),
                record(1, sample="S3"),
            ],
            consequences=[
                consequence(n, symbol=f"G{n}", ensembl_gene_id="E", vep_impact="HIGH")
                for n in (1, 2)
            ],
            gene_inheritance=[dict(ensembl_gene_id="E", inheritance=["dominant"])],
            gene_lists=[dict(list_name="mine", line_no=1, value="G2")],
            biospecimens=[
                dict(biospecimen_id=sample, study_id=study, affected=True)
                for sample, study in study_by_sample.items()
            ],
        )
        (tmp_path / "genes.txt").write_text("G1\n")
        filter_args = [
            "--maf",
            "0.01",
            "--known",
            "--gene-list",
            f"{tmp_path}/genes.txt",
            "--studies",
            "first",
        ]
        assert (
            main(["run", "case_diagnoses", "--data-dir", data_dir, *filter_args]) == 2
        )
        assert (
            main(
                [
                    "run",
                    "case_diagnoses",
                    "--data-dir",
                    data_dir,
                    *filter_args,
                    "--output",
                    f"{tmp_path}/cases",
                ]
            )
            == 0
        )
        assert f"output: {tmp_path}/cases" in capsys.readouterr().out
        statuses = values(
            spark.read.parquet(f"{tmp_path}/cases"), "biospecimen_id", "status"
        )
        assert statuses == [("S1", "explained"), ("S2", "unexplained")]

        gene_list_args = [
            "--data-dir",
            data_dir,
            "--list-name",
            "mine",
            "--result",
            f"{tmp_path}/listed",
        ]
        assert main(["run", "filter_gene_list", *gene_list_args]) == 0
        assert values(spark.read.parquet(f"{tmp_path}/listed"), "biospecimen_id") == [
            "S2"
        ]
        assert main(["run", "vcf_scan", "--data-dir", data_dir, "--maf", "0.01"]) == 2
