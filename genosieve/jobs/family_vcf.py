"""Merge each family's individually called samples into a multi-sample VCF with a matching pedigree file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    format_string,
    lit,
    map_from_entries,
    nullif,
    sort_array,
    struct,
    transform,
    when,
)

from genosieve.functions.variants import karyotype_key
from genosieve.operators.calls import carried_calls, sequenced_samples
from genosieve.operators.joins import skew_join
from genosieve.schema import VARIANT_KEY
from genosieve.session import run_concurrently
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.sinks.text_files import write_text_files
from genosieve.storage.working import materialize

HEADER = (
    "##fileformat=VCFv4.2\n"
    '##FORMAT=<ID=GT,Number=1,Type=String,Description="Genotype that the reads support">\n'
    '##FORMAT=<ID=DP,Number=1,Type=Integer,Description="Read depth">\n'
    "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\t"
)
# A member's VCF has no information on sites it omits, so they are written as missing, not homozygous reference.
MISSING_SAMPLE_FIELD = "./.:."
# PED columns: family, individual, father, mother, sex (1 male, 2 female), status (1 unaffected, 2 affected); 0 is unknown.
PEDIGREE_FIELDS = (
    *(
        "family_id",
        "biospecimen_id",
        "coalesce(father_id, '0')",
        "coalesce(mother_id, '0')",
    ),
    "CASE sex WHEN 'male' THEN 1 WHEN 'female' THEN 2 ELSE 0 END",
    "coalesce(int(affected) + 1, 0)",
)


def write_family_vcfs(
    records: DataFrame,
    biospecimens: DataFrame,
    output_dir: str,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write `<family_id>.vcf.gz` and `<family_id>.ped` for each family with two or more sequenced members.

    Returns one row per data line with the family, the variant, and tab-separated `samples` and `genotypes`.
    A member's calls of the same variant are deduplicated by highest read depth, then highest allele fraction.
    """
    sequenced = biospecimens.filter("family_id IS NOT NULL").join(
        sequenced_samples(records), "biospecimen_id", "semi"
    )
    all_families = sequenced.groupBy("family_id").agg(
        sort_array(collect_list("biospecimen_id")).alias("members")
    )
    families = materialize(all_families.filter("size(members) > 1"))
    members = families.select("family_id", explode("members").alias("biospecimen_id"))
    sites = materialize(
        _build_family_sites(carried_calls(records, settings), members, families)
    )

    def with_file_name(df: DataFrame, extension: str) -> DataFrame:
        return df.withColumn("name", concat("family_id", lit(extension)))

    def write_vcfs() -> None:
        line = format_string(
            "chr%s\t%d\t.\t%s\t%s\t.\t.\t.\tGT:DP\t%s", *VARIANT_KEY, "genotypes"
        )
        data_lines = sites.withColumns(
            {"sort_key": karyotype_key(col("chromosome")), "line": line}
        )
        headers = families.select(
            "family_id", concat(lit(HEADER), array_join("members", "\t")).alias("line")
        )
        lines = with_file_name(
            data_lines.unionByName(headers, allowMissingColumns=True), ".vcf.gz"
        )
        write_text_files(
            lines,
            with_file_name(families, ".vcf.gz"),
            ["sort_key", "start", "reference", "alternate"],
            output_dir,
        )

    def write_pedigrees() -> None:
        individuals = biospecimens.join(members, "biospecimen_id", "semi")
        lines = with_file_name(
            individuals.withColumn(
                "line", concat_ws("\t", *map(expr, PEDIGREE_FIELDS))
            ),
            ".ped",
        )
        write_text_files(
            lines,
            with_file_name(families, ".ped"),
            ["biospecimen_id"],
            output_dir,
            compressed=False,
        )

    run_concurrently(records.sparkSession, write_vcfs, write_pedigrees)
    return sites


def _build_family_sites(
    carried: DataFrame, members: DataFrame, families: DataFrame
) -> DataFrame:
    best_call_sql = "max(struct(dp, variant_allele_fraction, string(adjusted_calls) AS text, adjusted_calls)) AS best"
    calls = carried.select(
        "biospecimen_id",
        *VARIANT_KEY,
        "dp",
        "variant_allele_fraction",
        "adjusted_calls",
    )
    sample_fields = (
        skew_join(calls, members, ["biospecimen_id"])
        .groupBy("family_id", *VARIANT_KEY, "biospecimen_id")
        .agg(expr(best_call_sql))
        .groupBy("family_id", *VARIANT_KEY)
        .agg(
            map_from_entries(
                collect_list(
                    struct("biospecimen_id", _format_sample_field(col("best")))
                )
            ).alias("cells")
        )
    )
    ordered_fields = transform(
        "members",
        lambda member: coalesce(col("cells")[member], lit(MISSING_SAMPLE_FIELD)),
    )
    return skew_join(sample_fields, families, ["family_id"]).select(
        "family_id",
        *VARIANT_KEY,
        array_join("members", "\t").alias("samples"),
        array_join(ordered_fields, "\t").alias("genotypes"),
    )


def _format_sample_field(call: Column) -> Column:
    alleles = transform(
        call["adjusted_calls"], lambda allele: when(allele >= 0, allele.cast("string"))
    )
    genotype = nullif(array_join(alleles, "/", "."), lit(""))
    return array_join(array(genotype, call["dp"].cast("string")), ":", ".")
