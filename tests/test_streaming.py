"""Tests for streaming jobs across micro-batches, restarts and crashes before the checkpoint commit."""

import datetime
import gzip
import os
from dataclasses import replace
from pathlib import Path

import pytest

from genosieve.analyses.known_variants import build_known_catalogue
from genosieve.operators.annotation import build_annotation
from genosieve.schema import VARIANT_KEY
from genosieve.streaming.base import join_static
from genosieve.streaming.clinvar_state import ClinvarStateStream
from genosieve.streaming.daily_intake import DailyIntakeStream
from genosieve.streaming.gene_carriers import GeneCarrierStream
from genosieve.streaming.known_alerts import KnownAlertStream
from genosieve.streaming.trio_ready import TrioReadyStream
from genosieve.streaming.vcf_filter import VcfFilterStream
from tests.rows import (
    assertion,
    clinvar_change,
    consequence,
    day,
    delivery_row,
    genotype,
    mutation,
    record,
    sources,
    table,
    values,
    vcf_header,
    vcf_line,
    vcf_text,
)


class StreamFeeder:
    """Appends rows of one table to a streaming job's input directory, restarting the job after each append."""

    def __init__(self, spark, base_dir: Path, name: str, job_class, *job_args):
        self.spark = spark
        self.name = name
        self.arguments = job_args
        self.inbox = f"{base_dir}/inbox"
        self.job = job_class(spark, f"{base_dir}/job")

    def deliver(self, *rows: dict) -> None:
        table(self.spark, self.name, rows).coalesce(1).write.mode("append").parquet(
            self.inbox
        )
        stream_df = self.spark.readStream.schema(
            table(self.spark, self.name).schema
        ).parquet(self.inbox)
        self.job.start(stream_df, *self.arguments).awaitTermination()


def delete_checkpoint_commit(job, batch_id: int) -> None:
    """Simulate a crash after a micro-batch is published but before it is committed to the checkpoint."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(job.path, "checkpoint", "commits", name).unlink()


def test_alert_is_emitted_exactly_once_in_first_matching_batch(spark, tmp_path):
    catalogue_df = build_known_catalogue(
        table(spark, "clinvar", [assertion(1)]),
        table(spark, "hgmd", map(mutation, (1, 2))),
    )
    feeder = StreamFeeder(
        spark, tmp_path, "vcf_records", KnownAlertStream, catalogue_df
    )
    feeder.deliver(
        record(1),
        record(1),
        record(3),
        record(2, genotypes=[genotype(reads=None, calls=[-1, -1])]),
    )
    feeder.deliver(record(1, file_id=2), record(2, 0.5), record(2, sample=None))
    delete_checkpoint_commit(feeder.job, 1)
    feeder.deliver(record(2), record(1, sample="S2"))
    batch_dfs = (
        feeder.job.batches.read_batch("alerts", batch_id) for batch_id in range(3)
    )
    alerts = [values(df, "biospecimen_id", "start", "sources") for df in batch_dfs]
    assert alerts == [[("S1", 1, "both")], [("S1", 2, "hgmd")], [("S2", 1, "both")]]
    assert feeder.job.alerts().count() == 3


@pytest.mark.parametrize("is_small", [True, False])
def test_carrier_and_variant_counts_are_deduplicated_across_batches(
    spark, tmp_path, is_small
):
    consequences = [
        consequence(1),
        consequence(2),
        consequence(3, symbol="GENB"),
        consequence(4, symbol=None),
    ]
    annotation = replace(
        build_annotation(sources(spark, consequences=consequences)), is_small=is_small
    )
    feeder = StreamFeeder(spark, tmp_path, "vcf_records", GeneCarrierStream, annotation)
    columns = ("symbol", "report_rows", "samples", "variants")
    feeder.deliver(record(1), record(1), record(3, sample=None), record(4))
    assert values(feeder.job.counts(), *columns) == [
        ("GENA", 2, 1, 1),
        ("GENB", 1, 0, 1),
    ]
    delete_checkpoint_commit(feeder.job, 0)
    feeder.deliver(record(1, sample="S2"), record(2), record(2, 0.5, sample="S3"))
    assert values(feeder.job.counts(), *columns) == [
        ("GENA", 4, 2, 2),
        ("GENB", 1, 0, 1),
    ]


def test_new_batch_does_not_read_member_files_of_earlier_batches(spark, tmp_path):
    annotation = build_annotation(sources(spark, consequences=[consequence(1)]))
    feeder = StreamFeeder(spark, tmp_path, "vcf_records", GeneCarrierStream, annotation)
    feeder.deliver(*(record(1, sample=f"S{i}") for i in range(50)))
    member_files = list(Path(feeder.job.path).glob("**/members/*.parquet"))
    for path in member_files:
        path.write_bytes(b"damaged on purpose, so that reading it again would fail")
    feeder.deliver(record(1, sample="S7"), record(1, sample="new"))
    assert member_files and values(
        feeder.job.counts(), "report_rows", "samples", "variants"
    ) == [(52, 51, 1)]


def test_screen_is_built_once_and_corrupt_file_does_not_fail_stream(spark, tmp_path):
    annotation = build_annotation(
        sources(spark, consequences=[consequence(1)], clinvar=[assertion(1)])
    )
    build_count = spark.sparkContext.accumulator(0)

    def count_screen_builds(batches):
        for batch in batches:
            build_count.add(len(batch))
            yield batch

    words_df = annotation.known.words
    instrumented_annotation = replace(
        annotation,
        known=replace(
            annotation.known,
            words=words_df.mapInArrow(count_screen_builds, words_df.schema),
        ),
    )
    input_dir = tmp_path / "inbox"
    job = VcfFilterStream(spark, f"{tmp_path}/job")
    input_dir.mkdir()
    compressed = gzip.compress(
        vcf_text([*vcf_header("S1"), vcf_line(1, info="gnomad_3_1_1_AF=0.5")])
    )
    # The second file is deliberately truncated.
    contents = {
        "a.vcf.gz": compressed,
        "b.vcf.gz": compressed[:-9],
        "c.vcf.gz": compressed,
        "_d.vcf.gz": compressed,
        "e.vcf": b"",
    }
    for name, content in contents.items():
        (input_dir / name).write_bytes(content)
    job.start(
        str(input_dir), instrumented_annotation, files_per_batch=1
    ).awaitTermination()
    assert job.batches.count() >= 3 and build_count.value == 1
    assert [Path(uri).name for uri in values(job.rows(), "file_id")] == [
        "a.vcf.gz",
        "c.vcf.gz",
    ]
    rejection_reasons = {
        Path(uri).name: reason for uri, reason in job.refused(str(input_dir)).collect()
    }
    assert rejection_reasons == {
        "b.vcf.gz": "unreadable",
        "_d.vcf.gz": "hidden_name",
        "e.vcf": "no_header",
    }


def test_late_or_duplicate_change_does_not_overwrite_newer_state(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "clinvar_changes", ClinvarStateStream)
    feeder.deliver(
        clinvar_change(1, "gone", 5, "delete"),
        clinvar_change(2, "tied", 5),
        clinvar_change(3, None, 5),
        clinvar_change(4, "x", 5, "merge"),
    )
    delete_checkpoint_commit(feeder.job, 0)
    feeder.deliver(
        clinvar_change(5, "gone", 1),
        clinvar_change(2, "tied", 5),
        clinvar_change(6, "tied", 5, clin_sig=None),
        clinvar_change(7, "new", 0),
    )
    assert values(
        feeder.job.states(),
        "name",
        "change_id",
        "deleted",
        "pathogenic",
        "change_count",
    ) == [
        ("gone", 1, True, False, 2),
        ("new", 7, False, True, 1),
        ("tied", 6, False, False, 2),
    ]


def test_late_records_are_counted_by_event_date(spark, tmp_path):
    deliveries = [
        delivery_row(1, "S1", 0.75, received_at=day(2.75)),
        delivery_row(2, "S2", 0.5, received_at=day(40)),
    ]
    feeder = StreamFeeder(
        spark,
        tmp_path,
        "vcf_records",
        DailyIntakeStream,
        table(spark, "vcf_files", deliveries),
    )
    feeder.deliver(record(1), record(2, reads=[20, 0]), record(3, file_id=99))
    delete_checkpoint_commit(feeder.job, 0)
    feeder.deliver(record(1, file_id=2))
    assert feeder.job.counts().collect() == [
        (datetime.date(2024, 1, 1), "unknown", 3, 2, 1)
    ]


def test_trio_is_emitted_exactly_once_when_last_member_arrives(spark, tmp_path):
    parents_by_child = {
        "early": ("dad", "mum"),
        "late": ("dad", "mum"),
        "same": ("mum", "mum"),
        "waiting": ("dad", "absent"),
    }
    biospecimens = [
        dict(biospecimen_id=child, father_id=parents[0], mother_id=parents[1])
        for child, parents in parents_by_child.items()
    ]
    feeder = StreamFeeder(
        spark,
        tmp_path,
        "vcf_files",
        TrioReadyStream,
        table(spark, "biospecimens", biospecimens),
    )
    arrival_order = ["early", "dad", "same", "waiting", "mum", "mum", "dad", "late"]
    files = [delivery_row(i, sample, i) for i, sample in enumerate(arrival_order)]
    feeder.deliver(*files[:4])
    assert feeder.job.announcements().isEmpty()
    feeder.deliver(*files[4:6])
    delete_checkpoint_commit(feeder.job, 1)
    feeder.deliver(*files[6:])
    announcements = (
        feeder.job.announcements().toArrow().sort_by("biospecimen_id").to_pylist()
    )
    expected = [("early", None, day(0), day(4)), ("late", None, day(1), day(7))]
    assert [tuple(row.values()) for row in announcements] == expected


def test_incoming_files_are_processed_exactly_once_regardless_of_age(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    annotation = build_annotation(sources(spark, consequences=map(consequence, (1, 2))))
    job = VcfFilterStream(spark, f"{tmp_path}/job")
    input_dir.mkdir()
    (input_dir / "a [1].vcf").write_bytes(
        vcf_text([*vcf_header("S1"), vcf_line(1), vcf_line(1), vcf_line(3)])
    )
    (input_dir / "headless.vcf").write_bytes(vcf_text([vcf_line(1)]))
    job.start(str(input_dir), annotation).awaitTermination()
    delete_checkpoint_commit(job, 0)
    (input_dir / "old").mkdir()
    (input_dir / "old" / "b.vcf.gz").write_bytes(
        gzip.compress(vcf_text([*vcf_header("S2"), vcf_line(2)]))
    )
    os.utime(input_dir / "old" / "b.vcf.gz", (day(0).timestamp(),) * 2)
    job.start(str(input_dir), annotation).awaitTermination()
    assert values(job.rows(), "biospecimen_id", "start") == [
        ("S1", 1),
        ("S1", 1),
        ("S2", 2),
    ]
    assert [(Path(uri).name, reason) for uri, reason in job.refused().collect()] == [
        ("headless.vcf", "no_header")
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1_000_000])
def test_stream_static_join_gives_same_rows_with_and_without_broadcast(
    spark, configure, tmp_path, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    input_df = table(spark, "clinvar", map(assertion, (1, 1, 1, 2, 3)))
    input_df.write.parquet(f"{tmp_path}/inbox")
    stream_df = spark.readStream.schema(input_df.schema).parquet(f"{tmp_path}/inbox")
    joined_df = join_static(
        stream_df,
        table(spark, "hgmd", map(mutation, (1, 2, 2))),
        VARIANT_KEY,
        broadcast_bytes,
    )
    writer = joined_df.writeStream.option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    ).trigger(availableNow=True)
    writer.start(f"{tmp_path}/joined").awaitTermination()
    assert (
        values(spark.read.parquet(f"{tmp_path}/joined"), "id")
        == ["H1"] * 3 + ["H2"] * 2
    )


@pytest.mark.parametrize(
    ("variants", "is_broadcast"), [(100, True), (150_000, False), (600_000, False)]
)
def test_large_catalogue_is_not_broadcast_despite_small_file_size(
    spark, tmp_path, capsys, variants, is_broadcast
):
    key_exprs = (
        "'1' AS chromosome",
        "id AS start",
        "'A' AS reference",
        "'G' AS alternate",
    )
    catalogue_df = spark.range(variants).selectExpr(
        *key_exprs, "'both' AS sources", "'A' AS variation_ids", "'H' AS hgmd_ids"
    )
    input_df = table(spark, "vcf_records", map(record, (1, 1, variants - 1, variants)))
    input_df.write.parquet(f"{tmp_path}/inbox")
    job = KnownAlertStream(spark, f"{tmp_path}/job")
    query = job.start(
        spark.readStream.schema(input_df.schema).parquet(f"{tmp_path}/inbox"),
        catalogue_df,
    )
    query.awaitTermination()
    query.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == is_broadcast
    assert values(job.alerts(), "start", "sources") == [
        (1, "both"),
        (variants - 1, "both"),
    ]
