"""Export filtered variants as a sites-only VCF for downstream tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    format_string,
    lit,
    monotonically_increasing_id,
    when,
)

from genosieve.functions.text import join_sorted
from genosieve.functions.vcf import MISSING
from genosieve.schema import VARIANT_KEY
from genosieve.sinks.reports import sort_for_report

HEADER_LINES = (
    "##fileformat=VCFv4.2",
    '##INFO=<ID=CARRIERS,Number=1,Type=Integer,Description="Biospecimens that carry the variant">',
    "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO",
)


def format_site_lines(deleterious: DataFrame) -> DataFrame:
    """Format one VCF `line` per variant, including its database IDs and carrier count."""
    per_variant = deleterious.groupBy(*VARIANT_KEY).agg(
        array_union(collect_set("variation_id"), collect_set("hgmd_id")).alias("ids"),
        count_distinct("biospecimen_id").alias("carriers"),
    )
    ids = coalesce(join_sorted(col("ids"), ";"), lit(MISSING))
    line_format = "chr%s\t%d\t%s\t%s\t%s\t.\t.\tCARRIERS=%d"
    line = format_string(
        line_format, "chromosome", "start", ids, "reference", "alternate", "carriers"
    )
    return per_variant.select(*VARIANT_KEY, line.alias("line"))


def write_sites_vcf(sites: DataFrame, path: str) -> None:
    """Write materialized `format_site_lines` output as part files in report order, each a valid VCF with a header."""
    header = lit("\n".join(HEADER_LINES))
    if sites.isEmpty():
        lines = sites.sparkSession.range(1, numPartitions=1).select(header)
    else:
        # The lower 33 bits of the ID hold the row index within the partition, so 0 marks the start of a part file.
        is_first_row = monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
        lines = sort_for_report(sites).select(
            concat_ws("\n", when(is_first_row, header), "line")
        )
    lines.write.text(path)
