"""Pipeline from raw documents to packed training sequences: clean, deduplicate documents and passages, mix and pack.

Each stage takes (spark, docs, sf_dir). All but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from genosieve.llm.frames import materialize_and_free_shuffle
from genosieve.llm.mixing import mix_sources
from genosieve.llm.near_dedup import drop_near_duplicates
from genosieve.llm.packing import split_into_pieces, pack_pieces
from genosieve.llm.plans import read_corpus_table, load_packing_encoder
from genosieve.llm.quality_rules import apply_quality_rules
from genosieve.llm.substring_dedup import remove_repeated_passages


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules, including null and empty texts."""
    evaluated = apply_quality_rules(_alias_passthrough_columns(docs))
    return _restore_columns(
        evaluated.filter("kept").withColumn("text", col("clean_text")), docs
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the lowest id in each group and all rows with a null id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document. Drop a document only if this removes all of its words."""
    deduplicated = remove_repeated_passages(_alias_passthrough_columns(docs))
    return _restore_columns(
        deduplicated.filter("n_removed = 0 OR n_removed < n_words"), docs
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upsampling small sources. Repeated documents keep their original `doc_id`."""
    return _restore_columns(mix_sources(_alias_passthrough_columns(docs)), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its sequence position and 16-bit `token_ids`. Null ids are skipped."""
    return pack_pieces(split_into_pieces(docs, load_packing_encoder(spark), id_bytes=2))


STAGES = [
    ("quality_rules", clean_lines),
    ("near_dedup", drop_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing the output of each stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias the passthrough columns so that operator output columns cannot overwrite them."""
    return docs.toDF(*_get_internal_column_names(docs))


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Select the columns of `docs` under their original names. If `n_chars` is present, recompute it from `text`."""
    restored = df.select(*_get_internal_column_names(docs)).toDF(*docs.columns)
    if "n_chars" not in docs.columns:
        return restored
    return restored.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def _get_internal_column_names(docs: DataFrame) -> list[str]:
    operator_columns = ("doc_id", "text", "source")
    return [
        name if name.lower() in operator_columns else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
