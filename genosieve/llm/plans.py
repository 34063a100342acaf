"""Plans that run the corpus operators with production settings on a directory of `<table>.parquet` datasets.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `pages` (page_id, url)
and `embeddings` (vec_id, embedding). When an operator outputs text or token ids, its plan returns their checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    sha2,
    struct,
)

from genosieve.llm.frames import text_or_empty
from genosieve.llm.mixing import mix_sources
from genosieve.llm.near_dedup import find_near_duplicate_groups
from genosieve.llm.neighbours import find_nearest_neighbours
from genosieve.llm.packing import split_into_pieces, pack_pieces
from genosieve.llm.quality_classifier import score_quality
from genosieve.llm.quality_rules import LINE_RULES, apply_quality_rules
from genosieve.llm.sharding import assign_shards
from genosieve.llm.substring_dedup import remove_repeated_passages
from genosieve.llm.token_files import read_token_files, write_token_files
from genosieve.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from genosieve.llm.url_filter import classify_urls
from genosieve.llm.words import extract_words
from genosieve.storage.working import resolve_output_path

NUM_SHARDS = 24
# Vectors whose id is divisible by this value are used as queries.
QUERY_STEP = 20
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_packing_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> DocumentEncoder:
    """Load the byte-level BPE encoder for training sequences, with id 0 as the end-of-document token."""
    return DocumentEncoder.load(
        spark, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third of the labels are `held_out` from training for evaluation."""
    train_labels_df = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    scores_df = score_quality(
        read_corpus_table(spark, data_dir, "documents"), train_labels_df
    )
    return scores_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's placement."""
    pieces_df = split_into_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        load_packing_encoder(spark, tokenizer_dir),
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and summarise each document's remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = concat_ws(" ", extract_words(text_or_empty()))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, marking the first in each group as kept."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(
    spark: SparkSession, data_dir: str, blocked_urls_df: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by its longest match in `URL_RULES`, falling back to a URL blocklist."""
    rules_df = spark.range(1).select(
        inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    )
    classified_df = classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        rules_df.toDF("host", "path", "verdict"),
        blocked_urls_df,
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign documents to 24 size-balanced shards. `output` stores the slot map; `slot` is the position in a shard."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    checksummed_df = docs_df.withColumn(
        "text_crc32", crc32(text_or_empty().cast("binary"))
    )
    return assign_shards(
        checksummed_df, NUM_SHARDS, resolve_output_path(spark, output, "slot_map")
    ).selectExpr(
        *(
            "doc_id",
            "size",
            "text_crc32",
            "'bytes' AS law",
            "shard",
            "position AS slot",
            "int(NULL) AS grown_shard",
        ),
        *("virtual_slot", "map_version"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, sampling each source in proportion to the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol, repetition and failed-line counts, and whether it passes the filter."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(f"{rule}_lines" for rule in LINE_RULES),
        "lost_share",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth vector, excluding the vector itself."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df, embeddings_df.filter(col("vec_id") % QUERY_STEP == 0)
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to `output`, then read them back and return a checksum per document."""
    encoder = DocumentEncoder.load(
        spark, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    path = resolve_output_path(spark, output, "tokens")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), encoder, path)
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", crc32("token_ids"))
        .drop("token_ids")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
