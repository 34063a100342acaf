"""Read gene lists: manually curated text files with one gene symbol per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import translate

from genosieve.errors import InputError
from genosieve.storage.locations import Location

# Copy-paste artifacts from documents: no-break spaces and line feeds.
IGNORED_CHARACTERS = "\N{NO-BREAK SPACE}\n"


def clean_gene_symbol(line: Column | str) -> Column:
    """Remove `IGNORED_CHARACTERS` from a line. Case and regular spaces are preserved, so they must match exactly."""
    return translate(line, IGNORED_CHARACTERS, "")


def parse_gene_symbols(lines: DataFrame) -> DataFrame:
    """Parse each line (`value`) of a single gene list into a `symbol`."""
    return lines.select(clean_gene_symbol("value").alias("symbol"))


def parse_named_gene_lists(lines: DataFrame) -> DataFrame:
    """Parse the lines of multiple gene lists into `list_name` and `symbol` columns."""
    return lines.select("list_name", clean_gene_symbol("value").alias("symbol"))


def read_gene_list(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the symbols from a headerless gene list file."""
    if not path or not Location(spark, path).exists():
        raise InputError(f"the gene list is missing: {path or 'no path was given'}")
    return parse_gene_symbols(spark.read.text(str(path)))
