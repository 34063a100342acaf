"""Tests for persisted tables: idempotent reruns, out-of-order inputs and recovery from partial failures."""

from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from genosieve import (
    FilterSettings,
    InputError,
    SettingsError,
    filter_variants,
    report_layout,
)
from genosieve.jobs.annotation_store import (
    read_annotation_store,
    write_annotation_store,
    write_gene_list_extract,
)
from genosieve.jobs.carried_store import CarriedStore
from genosieve.jobs.clinvar_store import ClinvarStore
from genosieve.jobs.cohort_run import CohortRun
from genosieve.plans.filtering import filter_stored_annotation
from genosieve.plans.folder import DataFolder
from genosieve.plans.sql import load_statement
from genosieve.storage.batches import BatchFolder
from genosieve.storage.working import materialize, working_folder
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    assertion,
    clinvar_change,
    consequence,
    delivery_row,
    genotype,
    make_vcf_lines_df,
    record,
    sources,
    table,
    values,
    vcf_header,
    vcf_line,
)


def test_batch_publish_is_atomic(spark, tmp_path):
    batches = BatchFolder(spark, f"{tmp_path}/store[1]")
    with pytest.raises(ZeroDivisionError), batches.publish() as batch_dir:
        spark.range(5).write.parquet(f"{batch_dir}/numbers")
        raise ZeroDivisionError
    with pytest.raises(InputError, match="nothing has been written"):
        batches.read("numbers")

    for num_rows in (1, 2):
        with batches.publish() as batch_dir:
            spark.range(num_rows).write.parquet(f"{batch_dir}/numbers")
    with pytest.raises(FileExistsError), batches.publish(1) as batch_dir:
        spark.range(9).write.parquet(f"{batch_dir}/numbers")
    assert values(batches.read("numbers"), "id") == [0, 0, 1]
    assert values(batches.read_latest("numbers"), "id") == [0, 1]
    assert batches.folder.names() == ["batch-000000", "batch-000001"]


def test_compaction_preserves_rows_and_reduces_file_count(spark, tmp_path):
    batches = BatchFolder(spark, str(tmp_path), packed=["numbers"], per_pack=3)
    for batch_id in range(8):
        assert batches.count() == batch_id
        with batches.publish() as batch_dir:
            spark.range(batch_id, batch_id + 1, numPartitions=1).write.parquet(
                f"{batch_dir}/numbers"
            )
        assert values(batches.read("numbers"), "id") == list(range(batch_id + 1))
    assert len(batches.read("numbers").inputFiles()) == 4


def test_working_tables_use_checkpoint_dir_and_cleanup_preserves_other_files(
    spark, configure, tmp_path
):
    (tmp_path / "not ours").touch()
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    with working_folder(spark) as working_dir:
        assert materialize(spark.range(3), working_dir).count() == 3
        assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]


class TestCohortRun:
    RECORDS = [
        record(start, file_id=file_id) for file_id in range(1, 7) for start in (1, 1, 2)
    ]

    def test_failed_run_resumes_with_only_unprocessed_files(self, spark, tmp_path):
        records_df = table(spark, "vcf_records", self.RECORDS)
        annotation_sources = sources(spark, consequences=[consequence(1)])
        fails_in_file_4 = expr("if(file_id = 4, raise_error('disk failure'), filters)")
        run = CohortRun(spark, str(tmp_path))
        with pytest.raises(SparkRuntimeException, match="disk failure"):
            run.run(
                materialize(records_df).withColumn("filters", fails_in_file_4),
                annotation_sources,
                batches=3,
            )
        assert values(run.ledger(), "file_id") == [1, 2]
        # Simulate uncommitted output left behind by a killed process.
        run.rows().write.parquet(f"{tmp_path}/results/.attempt-killed/rows")

        resumed_run = CohortRun(spark, str(tmp_path))
        for _ in range(2):
            resumed_run.run(
                records_df,
                replace(
                    annotation_sources,
                    consequences=annotation_sources.consequences.limit(0),
                ),
                batches=1,
            )
        assert resumed_run.results.count() == 2
        assert values(resumed_run.ledger(), *resumed_run.ledger().columns) == [
            (n, "S1", 3, 2) for n in range(1, 7)
        ]
        assert values(resumed_run.rows(), "file_id") == sorted([*range(1, 7)] * 2)

    def test_resume_rejects_changed_settings(self, spark, tmp_path):
        records_df = table(spark, "vcf_records", self.RECORDS)
        CohortRun(spark, str(tmp_path)).run(records_df, sources(spark), stop_after=0)
        with pytest.raises(SettingsError, match="other settings"):
            CohortRun(spark, str(tmp_path), FilterSettings(max_frequency=0.5)).run(
                records_df, sources(spark)
            )


@pytest.mark.parametrize(
    "order", [("records", "text", "text"), ("text", "records", "records")]
)
def test_merge_keeps_latest_file_per_sample_regardless_of_order(spark, tmp_path, order):
    deliveries = {1: ("replaced", 0), 2: ("emptied", 0), 3: ("stays", 5), 4: (None, 0)}
    deliveries |= {
        5: ("replaced", 0),
        6: ("emptied", 1),
        7: ("stays", 4),
        8: ("stays", 9),
        9: ("stays", 9),
        10: ("new", 0),
    }
    deliveries_df = table(
        spark,
        "vcf_files",
        (delivery_row(file_id, *delivery) for file_id, delivery in deliveries.items()),
    )
    loaded_records = [
        *(record(n, file_id=n) for n in range(1, 5)),
        record(3, file_id=3, genotypes=[genotype(depth=35)]),
    ]
    lines_by_file = {
        n: [*vcf_header(deliveries[n][0]), vcf_line(n)] for n in (5, 7, 10)
    }
    lines_by_file |= {
        6: vcf_header("emptied"),
        8: [*vcf_header("other"), vcf_line(8)],
        9: vcf_header("stays")[2:],
    }

    store = CarriedStore(spark, str(tmp_path))
    for input_type in order:
        if input_type == "records":
            store.merge_records(
                table(spark, "vcf_records", loaded_records), deliveries_df
            )
        else:
            store.merge_vcf_lines(
                make_vcf_lines_df(spark, lines_by_file), deliveries_df
            )
    expected = [("new", 10, 20), ("replaced", 5, 20), ("stays", 3, 35)]
    assert values(store.rows(), "biospecimen_id", "start", "dp") == expected
    assert store.batches.count() == 2


def test_clinvar_store_handles_replayed_and_late_change_feeds(spark, tmp_path):
    newer_changes = [
        clinvar_change(11, "A1", 5),
        clinvar_change(12, "A2", 5, "delete"),
        clinvar_change(13, None, 5),
        clinvar_change(14, "A3", 5, "merge"),
    ]
    older_changes = [
        clinvar_change(21, "A1", 1),
        clinvar_change(22, "A2", 1),
        clinvar_change(23, "A9", 1),
    ]
    store = ClinvarStore(spark, str(tmp_path))
    store.create(
        table(
            spark,
            "clinvar",
            [*map(assertion, (1, 1, 2, 3, 3)), assertion(4, name=None)],
        )
    )
    for changes in (newer_changes, older_changes, newer_changes):
        store.apply(table(spark, "clinvar_changes", changes))
    assert values(store.assertions(), "name", "start") == [
        (None, 4),
        ("A1", 11),
        ("A3", 3),
        ("A3", 3),
        ("A9", 23),
    ]
    assert values(store.quarantined(), "change_id") == [13, 14]


def test_annotation_store_is_reusable_and_prunes_chromosome_partitions(
    spark, awkward_dir, tmp_path
):
    store_path = f"{tmp_path}/store"
    write_annotation_store(DataFolder(spark, awkward_dir).sources, store_path)
    expected = run_sql(load_statement("filter_all_genes"), awkward_dir)
    assert_same_rows(
        filter_stored_annotation(spark, awkward_dir, store_path).toArrow(), expected
    )

    chr2_df = read_annotation_store(spark, store_path).rows.filter("chromosome = '2'")
    for chr1_file in tmp_path.glob("store/chromosome=1/*.parquet"):
        chr1_file.write_bytes(
            b"made-up damage, which would be an error if this file were read"
        )
    assert set(values(chr2_df, "chromosome")) == {"2"}


def test_gene_list_extract_gives_same_rows_as_full_tables(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    genes_df = data.gene_list("cardiac")
    extract = write_gene_list_extract(data.sources, genes_df, str(tmp_path))
    report_df = report_layout(filter_variants(data.records, extract, genes=genes_df))
    assert_same_rows(
        report_df.toArrow(), run_sql(load_statement("filter_gene_list"), awkward_dir)
    )
