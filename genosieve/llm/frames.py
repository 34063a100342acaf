"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, pmod, xxhash64

from genosieve.storage.working import materialize

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the UTF-8 bytes of `text` for rows with a non-null ID. Null text becomes empty."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().cast("binary").alias("text"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace the struct column `struct_col` with its fields, overwriting columns with the same names."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns.

    The struct is wrapped in a generator (`explode`), which acts as an optimization barrier for Catalyst. It is thus
    evaluated once per row instead of again in every downstream filter that references one of its fields.
    """
    temp_col = unique_column_name(df, "_record")
    return flatten_struct(
        df.select("*", explode(array(struct_expr)).alias(temp_col)), temp_col
    )


def bounded_sample(df: DataFrame, key: str, limit: int, total_rows: int) -> DataFrame:
    """Sample up to `limit` rows, selected and ordered by a hash of `key`. Keep all rows if `total_rows <= limit`."""
    key_hash = xxhash64(key)
    return (
        df.filter(pmod(key_hash, lit(max(total_rows, 1))) < 2 * limit)
        .orderBy(key_hash)
        .limit(limit)
    )


def materialize_and_free_shuffle(
    df: DataFrame, work_dir: str | None = None
) -> DataFrame:
    """Materialize an intermediate table and have Spark clean up its shuffle files immediately.

    Otherwise they would occupy executor disk space until garbage collection, while later stages write more.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, work_dir)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)
