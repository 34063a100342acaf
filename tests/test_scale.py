"""Scalability tests: query plan shape and distribution of skewed keys across tasks."""

import random
import re
import statistics
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    floor,
    spark_partition_id,
    struct,
    xxhash64,
)

from genosieve import AnnotationPaths, FilterSettings, filter_variants, report_layout
from genosieve.analyses import known_variants
from genosieve.analyses.families import find_compound_heterozygotes
from genosieve.analyses.findings import build_study_rollup
from genosieve.analyses.intake import validate_files
from genosieve.functions.text import stringify_array_columns
from genosieve.jobs.text_scan import extract_line_fields
from genosieve.operators import annotation, screens
from genosieve.operators.annotation import (
    join_annotation_sources,
    skew_join_annotation_sources,
    build_annotation,
    build_annotation_for_gene_lists,
    build_annotation_for_genes,
)
from genosieve.operators.filtering import mark_candidates
from genosieve.operators.joins import salted_join, skew_join
from genosieve.operators.ordered import (
    exact_median,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from genosieve.operators.screens import VariantScreen
from genosieve.operators.sizes import fits_broadcast
from genosieve.plans.catalogue import PLANS
from genosieve.plans.folder import DataFolder
from genosieve.plans.sql import load_statement
from genosieve.schema import ANNOTATION_COLUMNS
from genosieve.storage.working import materialize
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    assertion,
    consequence,
    genotype,
    dbnsfp_row,
    record,
    sources,
    table,
    values,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Lower the AQE skew thresholds so that partitions are split on test-sized data.
LARGE_SCALE_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def largest_task_share(df) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def sum_shuffle_metric(executed_df, metric: str) -> int:
    """Sum a Spark SQL metric over all shuffle exchanges. The DataFrame must already have been collected."""

    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    return sum_subtree(executed_df._jdf.queryExecution().executedPlan().executedPlan())


def test_filter_prunes_columns_pushes_down_predicates_and_shuffles_calls_once(
    spark, configure, plan_of, supplied_dir
):
    configure(NO_BROADCAST_CONF)
    plan = plan_of(PLANS["filter_all_genes"](spark, supplied_dir))
    read_schemas, pushed_filters = (
        " ".join(re.findall(f"{label}: .*", plan))
        for label in ("ReadSchema", "PushedFilters")
    )
    assert not re.search(
        "genotype_quality|phased|qual:|info_topmed_af|sift_score|geneinfo", read_schemas
    )
    assert all(
        name in pushed_filters
        for name in (
            "split_from_multi_allelic",
            "original_canonical",
            "(variant_class,DM)",
        )
    )
    assert len(re.findall(r"\) Exchange\nInput .*file_id", plan)) == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_short_gene_list_is_pushed_down_and_calls_are_not_shuffled(
    spark, configure, plan_of, tmp_path
):
    configure(NO_BROADCAST_CONF)
    annotation_sources = sources(
        spark,
        consequences=[consequence(1), consequence(2, chromosome="2", symbol="GENB")],
        dbnsfp=[dbnsfp_row(1, "3_4"), dbnsfp_row(2, "4_4", chromosome="2")],
    )
    for name in ("consequences", "dbnsfp"):
        getattr(annotation_sources, name).write.partitionBy("chromosome").parquet(
            f"{tmp_path}/{name}"
        )
    stored_sources = AnnotationPaths(
        f"{tmp_path}/consequences", f"{tmp_path}/dbnsfp"
    ).read(spark, known_sources=())
    records_df = table(
        spark,
        "vcf_records",
        [record(1), record(1, contig_name="chrX"), record(2, contig_name="chr2")],
    )
    genes_df = spark.createDataFrame([("GENA",), ("GENC",)], "symbol string")
    filtered_df = filter_variants(
        records_df, stored_sources, FilterSettings(known_sources=()), genes_df
    )
    assert "hashpartitioning" not in plan_of(filtered_df)
    plan = plan_of(join_annotation_sources(stored_sources.in_genes(genes_df)))
    assert "In(symbol, [GENA,GENC])" in plan and re.search(
        r"dbnsfp.*\nPartitionFilters: .* = 1\)", plan
    )
    assert values(filtered_df, "chromosome", "damage_pred_count") == [("1", "3_4")]


def test_gene_list_on_small_sources_avoids_shuffle_and_scans_each_table_once(
    spark, plan_of, supplied_dir
):
    plan = plan_of(PLANS["filter_gene_list"](spark, supplied_dir))
    assert "hashpartitioning" not in plan and plan.count("ReadSchema") == 5


def test_gene_in_multiple_lists_does_not_duplicate_annotation_rows(spark):
    annotation_sources = sources(
        spark, consequences=map(consequence, (1, 2)), clinvar=[assertion(2)]
    )

    def collect_annotation(num_lists):
        gene_lists_df = spark.range(num_lists).selectExpr(
            "concat('list', id) AS list_name", "'GENA' AS symbol"
        )
        return (
            build_annotation_for_gene_lists(annotation_sources, gene_lists_df)
            .rows.orderBy("start")
            .collect()
        )

    single_list_rows = collect_annotation(1)
    assert [row.variation_id for row in single_list_rows] == [
        None,
        "A2",
    ] and collect_annotation(50) == single_list_rows


def test_multi_list_filter_shuffles_calls_once_with_arrays_cast_to_string(
    spark, configure, plan_of, awkward_dir
):
    configure(NO_BROADCAST_CONF)
    plan = plan_of(PLANS["filter_every_gene_list"](spark, awkward_dir))
    (shuffled_columns,) = re.findall(r"\) Exchange\nInput (.*file_id.*)", plan)
    for name in ("ad", "calls", "adjusted_calls", "filters"):
        column = re.search(rf"\b{name}#\d+", shuffled_columns)[0]
        assert re.search(rf"as string\) AS {column}\b", plan)


def test_final_gene_list_join_is_broadcast_on_numeric_key(
    spark, configure, plan_of, awkward_dir
):
    configure(NO_BROADCAST_CONF)
    plan = plan_of(PLANS["filter_every_gene_list"](spark, awkward_dir), "simple")
    assert re.fullmatch(
        r"BroadcastHashJoin \[\w+#\d+L\]", re.search(r"\w+Join \[.*?\]", plan)[0]
    )


def test_gene_lists_too_large_to_broadcast_match_reference_sql(
    spark, configure, monkeypatch, awkward_dir
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(annotation, "fits_broadcast", lambda df: False)
    name = "filter_every_gene_list"
    assert_same_rows(
        PLANS[name](spark, awkward_dir).toArrow(),
        run_sql(load_statement(name), awkward_dir),
    )


def test_vcf_text_is_parsed_without_shuffle(spark, configure, plan_of, supplied_dir):
    configure(NO_BROADCAST_CONF)
    assert "hashpartitioning" not in plan_of(PLANS["vcf_scan"](spark, supplied_dir))


def test_screen_filters_out_most_common_variant_calls(spark, large_dir):
    data = DataFolder(spark, large_dir)
    marked_df = mark_candidates(
        data.carried().where("max_gnomad_topmed > 0.05"), data.annotation()
    )
    assert marked_df.agg(avg(col("candidate").cast("int"))).first()[0] < 0.1


def test_hot_path_codegen_stays_within_jit_method_size_limit(
    spark, configure, plan_of, awkward_dir
):
    configure({"spark.sql.adaptive.enabled": "false"})
    data = DataFolder(spark, awkward_dir)
    both_screens = replace(
        build_annotation_for_genes(data.sources, data.gene_list("cardiac")),
        known=data.annotation().known,
    )
    queries = {"text scan": extract_line_fields(data.lines, screened_for=both_screens)}
    plan_names = (
        "vcf_scan",
        "filter_all_genes",
        "filter_gene_list",
        "filter_stored_annotation",
        "filter_every_sample",
    )
    queries |= {
        name: PLANS[name](spark, awkward_dir)
        for name in (*plan_names, "filter_every_gene_list", "trio_de_novo")
    }
    method_sizes = {
        name: re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        for name, df in queries.items()
    }
    assert {
        name: size
        for name in method_sizes
        if (size := max(map(int, method_sizes[name]))) > 8000
    } == {}


def test_skewed_variant_is_spread_across_partitions(spark, configure):
    configure(LARGE_SCALE_CONF)
    template = table(spark, "vcf_records", [record(1)]).select(struct("*")).scalar()
    records_df = (
        spark.range(60_000, numPartitions=8)
        .select("id", template.alias("record"))
        .select("id", "record.*")
    )
    skewed_df = records_df.withColumns(
        {"file_id": xxhash64("id"), "start": expr("if(id % 3 = 0, 0, id % 1000)")}
    )
    filtered_df = filter_variants(
        skewed_df, sources(spark, consequences=map(consequence, range(1, 1001)))
    )
    assert largest_task_share(report_layout(filtered_df)) < 0.1


@pytest.mark.parametrize(
    ("consequences", "predictions"), [(3000, 3000), (1, 300_000), (300_000, 1)]
)
def test_hot_key_in_annotation_sources_is_split_with_default_config(
    spark, consequences, predictions
):
    annotation_sources = sources(
        spark,
        consequences=map(consequence, (1, 2)),
        dbnsfp=[dbnsfp_row(1, "1_2")],
        clinvar=[assertion(2)],
    )
    copies = {"consequences": consequences, "dbnsfp": predictions}
    repeat_expr = "explode(sequence(1, if(start = 1, {}, 1)))".format
    skewed_sources = annotation_sources.map(
        lambda name, df: materialize(
            df.selectExpr("*", repeat_expr(copies.get(name, 1)))
        )
    )
    joined_df = skew_join_annotation_sources(skewed_sources).withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = values(
        joined_df.where("start = 1").groupBy("task").count(), "count"
    )
    assert sum(rows_per_task) == consequences * predictions and max(
        rows_per_task
    ) < 0.35 * sum(rows_per_task)
    assert values(
        joined_df.where("start = 2"), "damage_pred_count", "variation_id"
    ) == [(None, "A2")]


@pytest.mark.parametrize("name", ["filter_all_genes", "filter_gene_list"])
def test_large_source_code_path_matches_reference_sql(
    spark, configure, monkeypatch, awkward_dir, name
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(annotation, "SMALL_SOURCE_BYTES", 0)
    monkeypatch.setattr(annotation, "SCREENING_RATIO", 0)
    monkeypatch.setattr(screens, "UNCOUNTED_BYTES", 0)
    assert_same_rows(
        PLANS[name](spark, awkward_dir).toArrow(),
        run_sql(load_statement(name), awkward_dir),
    )


def test_annotation_skew_join_matches_reference_sql(spark, awkward_dir):
    joined_df = skew_join_annotation_sources(
        DataFolder(spark, awkward_dir).sources, hot_rows=2
    )
    expected = run_sql(load_statement("annotation_store_build"), awkward_dir)
    assert_same_rows(
        stringify_array_columns(joined_df.select(*ANNOTATION_COLUMNS)).toArrow(),
        expected,
    )


def test_screen_false_positive_rate_stays_low_with_many_variants(spark):
    variants_df = spark.range(10_200_000).selectExpr(
        "'1' AS chromosome", "id AS start", "'A' reference", "'G' alternate"
    )
    screen = VariantScreen.of(variants_df.where("start < 10000000"))
    assert screen.apply(variants_df.where("start >= 10000000")).count() < 0.01 * 200_000


def test_fits_broadcast_uses_uncompressed_bytes_not_row_count_or_file_size(spark):
    small_df, large_df = (
        materialize(spark.range(200).selectExpr(f"array(repeat('A', {n})) AS alleles"))
        for n in (1, 9000)
    )
    assert fits_broadcast(small_df, 1_000_000) and not fits_broadcast(
        large_df, 1_000_000
    )


def test_compound_het_pairs_for_one_child_and_gene_are_spread_across_partitions(spark):
    parent_reads = [((10, 10), (20, 0)), ((20, 0), (10, 10))]
    trios = [
        [genotype("child"), *map(genotype, ("dad", "mum"), reads)]
        for reads in parent_reads
    ]
    records_df = table(
        spark,
        "vcf_records",
        (record(start, genotypes=trios[start % 2]) for start in range(1, 5001)),
    )
    biospecimens_df = table(
        spark,
        "biospecimens",
        [dict(biospecimen_id="child", father_id="dad", mother_id="mum")],
    )
    single_gene_annotation = build_annotation(
        sources(spark, consequences=map(consequence, range(1, 5001)))
    )
    pairs_df = find_compound_heterozygotes(
        records_df, biospecimens_df, single_gene_annotation
    )
    rows_per_task = values(pairs_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(rows_per_task) == 2500**2 and max(rows_per_task) < 0.35 * sum(
        rows_per_task
    )


def test_rollup_does_not_shuffle_findings_once_per_grouping_level(spark):
    findings_df = spark.range(6000, numPartitions=2).selectExpr(
        *(
            "string(id % 10) AS biospecimen_id",
            "'1' AS chromosome",
            "id AS start",
            "'A' reference",
            "'G' alternate",
        ),
        *("'HIGH' AS worst_impact", "id < 7 AS known"),
    )
    rollup_df = build_study_rollup(
        findings_df,
        spark.range(10).selectExpr(
            "string(id) AS biospecimen_id", "'heart' AS study_id"
        ),
    )
    assert [row[3:] for row in rollup_df.collect()] == [(6000, 7, 10, 6000)] * 4
    assert 6000 <= sum_shuffle_metric(rollup_df, "shuffleRecordsWritten") < 2.1 * 6000


def test_duplicate_detection_does_not_shuffle_full_rows_of_unique_variants(spark):
    # Use a random 1,000-character hgvsc value so that the rows compress poorly.
    wide_rows = [
        consequence(start, hgvsc=random.Random(start).randbytes(500).hex())
        for start in (1, *range(1, 2000))
    ]
    duplicates_df = known_variants.find_duplicate_variants(
        sources(spark, consequences=wide_rows)
    )
    assert [
        (row.start, row.row_count, row.distinct_rows) for row in duplicates_df.collect()
    ] == [(1, 2, 1)]
    assert (
        0
        < sum_shuffle_metric(duplicates_df, "shuffleBytesWritten")
        < 100 * len(wide_rows)
    )


def test_duplicate_detection_with_saturated_screen_matches_reference_sql(
    spark, monkeypatch, awkward_dir
):
    monkeypatch.setattr(known_variants, "REPEAT_SCREEN_WORDS", 1)
    name = "annotation_repeated_keys"
    assert_same_rows(
        PLANS[name](spark, awkward_dir).toArrow(),
        run_sql(load_statement(name), awkward_dir),
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, plan_of
):
    configure(LARGE_SCALE_CONF)
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "hash(id) AS value"
    )
    totals_df = (
        skew_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.sum(expr("value * count")))
    )
    assert len(totals_df.collect()) == 1000
    assert "skew=true" in plan_of(totals_df)


def test_salted_join_spreads_identical_rows_across_partitions(spark, configure):
    configure(LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"})
    joined_df = salted_join(
        spark.range(1600, numPartitions=16).selectExpr("id DIV 9999 AS id"),
        spark.range(3),
        ["id"],
    )
    assert joined_df.count() == 1600 and largest_task_share(joined_df) < 0.2


def test_running_aggregates_span_block_boundaries(spark):
    rng = random.Random(2)
    groups = {
        key: sorted(rng.sample(range(-200, 200), size))
        for key, size in (("a", 1), ("b", 9), ("c", 150))
    }
    df = spark.createDataFrame(
        [(key, n) for key, numbers in groups.items() for n in numbers],
        "key string, n long",
    )
    n = col("n")
    result_df = with_running_aggregates(
        df,
        ["key"],
        ["n"],
        floor(n / 16),
        a=sum_before(n),
        b=max_before(n),
        c=min_after(n),
    )
    assert values(result_df, *result_df.columns) == [
        (
            key,
            value,
            sum(numbers[:i]),
            max(numbers[:i], default=None),
            min(numbers[i + 1 :], default=None),
        )
        for key, numbers in groups.items()
        for i, value in enumerate(numbers)
    ]


def test_exact_median_matches_statistics_median(spark):
    rng = random.Random(4)
    population = [
        -1e9,
        -2.5,
        0.0,
        0.0,
        1.0,
        1.0 + 1e-9,
        3.0,
        *(rng.uniform(-5, 50) for _ in range(30)),
    ]
    groups = {
        size: rng.choices(population, k=size) for size in (1, 2, 3, 4, 10, 11, 500)
    }
    df = spark.createDataFrame(
        [(key, x) for key, group in groups.items() for x in group], "key int, x double"
    )
    expected = {key: statistics.median(group) for key, group in groups.items()}
    assert dict(exact_median(df, ["key"], "x", "median").collect()) == expected


def test_line_order_is_validated_across_block_boundaries(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    checks_df = validate_files(data.lines, data.deliveries, lines_per_block=7)
    assert_same_rows(
        checks_df.toArrow(), run_sql(load_statement("vcf_file_checks"), awkward_dir)
    )
