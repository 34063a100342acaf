"""Identify the files that Spark discovers, skips or fails to read, so that a job can account for every input file."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from genosieve.storage.locations import Location

# Names that Spark's readers treat as metadata files or incomplete uploads.
HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_")
# Exceptions thrown from these packages indicate corrupt file content rather than a storage failure.
DECOMPRESSION_PACKAGES = ("org.apache.hadoop.io.compress.", "java.util.zip.")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of each input file, including empty ones. Reuses the scan's file listing within the JVM."""
    spark = df.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        uris, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(dataset.toDF(), spark).selectExpr(
        r"regexp_replace(value, '^(\\w+):///', '$1:/') AS uri"
    )


def list_hidden_entries(spark: SparkSession, pattern: str) -> list[str]:
    """Return the URIs of files and directories at or below a glob pattern that Spark skips as hidden."""
    level = Location(spark, pattern)
    candidates = level.matches(files_only=True)
    while level.child("*").exists():
        candidates += level.child("{[_.]*,*._COPYING_}").matches()
        level = level.child("*")
    return [
        uri
        for uri in candidates
        if HIDDEN_NAME_PATTERN.fullmatch(uri.rpartition("/")[2])
    ]


def has_codec(spark: SparkSession, suffix: str) -> bool:
    """Return whether the session has a compression codec for the given file suffix."""
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    dummy_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(f"file{suffix}")
    return (
        codec_factory(spark._jsparkSession.sessionState().newHadoopConf()).getCodec(
            dummy_path
        )
        is not None
    )


def find_corrupt_file(error: Py4JJavaError) -> str | None:
    """Return the URI of the file that failed to decompress, or None for other failures, such as an outage."""
    uri, cause = None, error.java_exception
    while cause.getCause() is not None:
        if (cause.getMessage() or "").startswith("[FAILED_READ_FILE"):
            uri = cause.getMessageParameters()["path"].replace(":///", ":/", 1)
        cause = cause.getCause()
    frames = cause.getStackTrace()
    return (
        uri
        if len(frames) and frames[0].getClassName().startswith(DECOMPRESSION_PACKAGES)
        else None
    )
