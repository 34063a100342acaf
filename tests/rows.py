"""Synthetic test row builders. Rows have typical values at position `start` of chromosome 1 unless overridden."""

import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from genosieve import AnnotationSources
from genosieve.plans.sql import render_template
from tests.awkward import TABLE_SCHEMAS, FREQUENCY_LINE, write_tables
from tests.comparison import run_sql


def day(offset_days: float) -> datetime.datetime:
    """Return the UTC timestamp `offset_days` days after 2024-01-01."""
    return datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        days=offset_days
    )


def genotype(sample="S1", reads=(10, 10), calls=(0, 1), depth=20) -> dict:
    """Build a genotype that is heterozygous and well covered by default."""
    return dict(
        sample_id=sample,
        calls=calls,
        allele_depths=reads,
        depth=depth,
        genotype_quality=99,
    )


def record(start, frequency=0.0, sample="S1", reads=(10, 10), **changes) -> dict:
    """Build a single-sample VCF record in which the sample carries a rare variant."""
    site_fields = dict(
        file_id=1,
        contig_name="chr1",
        start=start - 1,
        reference_allele="A",
        alternate_alleles=["G"],
    )
    metadata = dict(
        filters=["PASS"],
        split_from_multi_allelic=False,
        info_gnomad_3_1_1_af=[frequency],
    )
    return site_fields | metadata | dict(genotypes=[genotype(sample, reads)]) | changes


def variant_key(start) -> dict:
    """Return the variant key of `record(start)`."""
    return dict(chromosome="1", start=start, reference="A", alternate="G")


def consequence(start, **changes) -> dict:
    """Build a canonical consequence in the gene GENA."""
    return (
        variant_key(start)
        | dict(symbol="GENA", vep_impact="MODERATE", original_canonical=True)
        | changes
    )


def dbnsfp_row(start, votes, **changes) -> dict:
    """Build a dbNSFP row with `votes` as its `damage_pred_count`."""
    return variant_key(start) | dict(damage_pred_count=votes) | changes


def assertion(start, **changes) -> dict:
    """Build a pathogenic ClinVar row."""
    return (
        variant_key(start)
        | dict(name=f"A{start}", clin_sig=["Pathogenic"], geneinfo="GENA:1")
        | changes
    )


def clinvar_change(
    change_id, name, changed_on, change_type="upsert", **changes
) -> dict:
    """Build a ClinVar change feed row, using `change_id` as the variant position."""
    change_metadata = dict(
        change_id=change_id,
        changed_at=day(changed_on),
        published_at=day(99),
        change_type=change_type,
    )
    return change_metadata | assertion(change_id, name=name, **changes)


def mutation(start, **changes) -> dict:
    """Build a disease-causing HGMD row."""
    return (
        variant_key(start)
        | dict(id=f"H{start}", variant_class="DM", symbol="GENA")
        | changes
    )


def delivery_row(file_id, sample, called_on=0, **changes) -> dict:
    """Build a delivery log row."""
    return (
        dict(
            file_id=file_id,
            biospecimen_id=sample,
            called_at=day(called_on),
            received_at=day(called_on),
        )
        | changes
    )


def vcf_header(*samples: str) -> list[str]:
    """Return valid VCF header lines for the given samples."""
    fixed_columns = "#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT".split()
    return [
        "##fileformat=VCFv4.2",
        FREQUENCY_LINE,
        "\t".join([*fixed_columns, *samples]),
    ]


def vcf_line(start, contig="chr1", info=".", samples=("0/1:10,10:20",)) -> str:
    """Return the VCF data line corresponding to `record(start)`."""
    return "\t".join(
        [contig, str(start), ".", "A", "G", "50", "PASS", info, "GT:AD:DP", *samples]
    )


def vcf_text(lines: list[str]) -> bytes:
    """Encode the lines as newline-terminated file content."""
    return "".join(f"{line}\n" for line in lines).encode()


def table(spark: SparkSession, name: str, rows=()) -> DataFrame:
    """Create a DataFrame with the named table's schema. Columns omitted from a row are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), pa.schema(TABLE_SCHEMAS[name]))
    )


def write_data_dir(output_dir: Path, **tables) -> str:
    """Write the given tables to a data directory, leaving all other tables empty."""
    tuples_by_table = {
        name: [tuple(map(row.get, TABLE_SCHEMAS[name])) for row in rows]
        for name, rows in tables.items()
    }
    return write_tables(output_dir, tuples_by_table)


def make_vcf_lines_df(
    spark: SparkSession, lines_by_file: dict[int, list[str]]
) -> DataFrame:
    """Create a `vcf_lines` DataFrame from a mapping of `file_id` to lines."""
    numbered_lines = (
        (file_id, *line)
        for file_id, lines in lines_by_file.items()
        for line in enumerate(lines, start=1)
    )
    return table(
        spark,
        "vcf_lines",
        (dict(zip(TABLE_SCHEMAS["vcf_lines"], row)) for row in numbered_lines),
    )


def sources(spark: SparkSession, **rows_by_table) -> AnnotationSources:
    """Build the four annotation sources. Omitted sources are empty."""
    table_names = ("consequences", "dbnsfp", "clinvar", "hgmd")
    return AnnotationSources(
        *(table(spark, name, rows_by_table.get(name, ())) for name in table_names)
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values or several columns as tuples, sorted with nulls first."""
    sorted_rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in sorted_rows]


def run_query(template: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query on a data directory and return its rows. The query may reference plan SQL as `{{name}}`."""
    return [
        tuple(row.values())
        for row in run_sql(render_template(template), data_dir).to_pylist()
    ]
