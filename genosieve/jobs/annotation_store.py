"""Precomputed annotations reused across runs: the combined store, gene list extracts and a known-variant screen."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from genosieve.functions.variants import has_complete_variant_key
from genosieve.operators.annotation import Annotation, skew_join_annotation_sources
from genosieve.operators.joins import skew_join
from genosieve.operators.screens import VARIANTS_PER_WORD, VariantScreen
from genosieve.schema import ANNOTATION_COLUMNS, VARIANT_KEY
from genosieve.sources.annotations import AnnotationSources
from genosieve.sources.tables import read_table
from genosieve.storage.working import write_table

MIN_SCREEN_WORDS = 1024


def write_annotation_store(sources: AnnotationSources, path: str) -> Annotation:
    """Join the sources and write the result partitioned by chromosome, with each file sorted by position."""
    joined_df = skew_join_annotation_sources(sources)
    sorted_df = joined_df.hint("rebalance", "chromosome").sortWithinPartitions(
        "chromosome", "start"
    )
    sorted_df.write.partitionBy("chromosome").parquet(path)
    return _load_annotation(joined_df.sparkSession, path, joined_df.schema)


def read_annotation_store(spark: SparkSession, path: str) -> Annotation:
    """Read an annotation store for `filter_deleterious_calls`. Filtering on `chromosome` enables partition pruning."""
    return _load_annotation(
        spark,
        path,
        read_table(spark, "annotation store", path, required=VARIANT_KEY).schema,
    )


def _load_annotation(spark: SparkSession, path: str, schema: StructType) -> Annotation:
    # By default, Spark infers partition values like 7 as numeric, and it writes empty partition values as null.
    fields = [
        StructField("chromosome", StringType()),
        *(field for field in schema if field.name != "chromosome"),
    ]
    df = spark.read.schema(StructType(fields)).parquet(path).fillna("", ["chromosome"])
    return Annotation.stored(
        df.selectExpr(*(name for name in ANNOTATION_COLUMNS if name in schema.names))
    )


def write_gene_list_extract(
    sources: AnnotationSources, genes: DataFrame, output_dir: str
) -> AnnotationSources:
    """Write each source's usable rows for the given genes to `<output_dir>/<source>.parquet`."""
    filtered_sources = sources.usable().in_genes(genes)

    def write_extract(name: str, df: DataFrame) -> DataFrame:
        return write_table(
            df.selectExpr(*sources.tables()[name].columns),
            f"{output_dir}/{name}.parquet",
        )

    consequences = write_extract(
        "consequences", filtered_sources.consequences.filter(has_complete_variant_key())
    )
    variant_keys = consequences.selectExpr(*VARIANT_KEY)
    other_tables = {
        name: df
        for name, df in filtered_sources.tables().items()
        if name != "consequences"
    }
    extracts = {
        name: write_extract(name, skew_join(df, variant_keys, VARIANT_KEY, "left_semi"))
        for name, df in other_tables.items()
    }
    return AnnotationSources(consequences, **extracts)


def write_screen(variants: DataFrame, path: str) -> VariantScreen:
    """Write a `VariantScreen` using about three bytes per variant. It can be shared without listing the variants."""
    variant_count = variants.selectExpr(*VARIANT_KEY).distinct().count()
    screen = VariantScreen.of(
        variants, max(MIN_SCREEN_WORDS, math.ceil(variant_count / VARIANTS_PER_WORD))
    )
    stored_words = write_table(screen.words.withColumn("size", lit(screen.size)), path)
    return VariantScreen(stored_words.drop("size"), screen.size)


def read_screen(spark: SparkSession, path: str) -> VariantScreen:
    """Read a `VariantScreen` written by `write_screen`."""
    words = read_table(
        spark, "variant screen", path, required=("word_no", "word", "size")
    )
    first_row = words.first()
    return VariantScreen(
        words.drop("size"), first_row["size"] if first_row else MIN_SCREEN_WORDS
    )
