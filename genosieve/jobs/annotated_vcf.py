"""Write copies of input VCF files with annotations and the filter result added to each record's INFO field."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    nullif,
    regexp_replace,
    split,
    when,
)

from genosieve.functions import vcf
from genosieve.functions.annotations import impact_name, impact_rank
from genosieve.functions.text import concat_distinct
from genosieve.functions.variants import has_complete_variant_key
from genosieve.jobs.vcf_reports import log_rejected_files
from genosieve.operators.annotation import canonical_consequences, damage_predictions
from genosieve.operators.calls import (
    is_carried_call,
    prepare_variants,
    with_adjusted_calls,
)
from genosieve.operators.filtering import is_damaging, is_rare
from genosieve.operators.joins import skew_join
from genosieve.schema import VARIANT_KEY
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.sinks.file_names import safe_file_name
from genosieve.sinks.text_files import write_text_files
from genosieve.sources.annotations import AnnotationSources
from genosieve.sources.vcf import parse_without_header
from genosieve.sources.vcf_headers import (
    COLUMN_HEADER,
    accepted_headers,
    validate_files,
    read_headers,
)
from genosieve.storage.working import materialize, write_table

INFO_HEADER_LINES = (
    '##INFO=<ID=GENES,Number=.,Type=String,Description="Genes with a consequence on their canonical transcript">',
    '##INFO=<ID=IMPACT,Number=1,Type=String,Description="Worst impact on a canonical transcript">',
    '##INFO=<ID=KNOWN,Number=1,Type=String,Description="Databases that call the variant pathogenic">',
    '##INFO=<ID=DELETERIOUS,Number=0,Type=Flag,Description="The filter keeps the call of the first sample">',
)


def write_annotated_vcfs(
    lines: DataFrame,
    sources: AnnotationSources,
    output_dir: str,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each accepted file to `<output_dir>/<file_id>.vcf.gz` and return the annotated data lines.

    Lines keep their original `line_no`. Empty lines, malformed lines and trailing carriage returns are dropped;
    otherwise only INFO changes. The manifest `<output_dir>/files.parquet` lists each file's output `name` or
    rejection `reason`.
    """
    headers = read_headers(lines)
    validation_results = validate_files(lines.select("file_id").distinct(), headers)
    file_name = safe_file_name(col("file_id").cast("string"), ".vcf.gz")
    manifest = write_table(
        validation_results.withColumn("name", when(col("reason").isNull(), file_name)),
        f"{output_dir}/files.parquet",
    )
    log_rejected_files(manifest)

    field_counts = accepted_headers(headers).selectExpr(
        "file_id", "header_fields AS field_count"
    )
    parsed = parse_without_header(
        lines.select("file_id", "line_no", "line"), settings
    ).filter("well_formed")
    calls = with_adjusted_calls(
        prepare_variants(
            skew_join(parsed, field_counts, field_counts.columns), settings
        ),
        settings,
    )
    annotated = skew_join(
        calls, _aggregate_variant_annotations(sources, settings), VARIANT_KEY, "left"
    )
    records = materialize(
        annotated.select("file_id", "line_no", _annotated_line(settings).alias("line"))
    )

    header_lines = materialize(
        _build_header_lines(skew_join(lines, field_counts, ["file_id"], "left_semi"))
    )
    output_lines = records.union(header_lines).withColumn("name", file_name)
    write_text_files(
        output_lines, manifest.filter("name IS NOT NULL"), ["line_no"], output_dir
    )
    return records


def _aggregate_variant_annotations(
    sources: AnnotationSources, settings: FilterSettings
) -> DataFrame:
    """Union all sources and aggregate to one row per variant, so duplicate keys cannot cause join fan-out."""
    usable_sources = sources.with_known_sources(settings.known_sources).usable()
    symbol = nullif(regexp_replace("symbol", r"[^A-Za-z0-9.\-]", "_"), lit(""))
    combined = canonical_consequences(usable_sources.consequences).select(
        *VARIANT_KEY,
        symbol.alias("symbol"),
        impact_rank(col("vep_impact")).alias("impact"),
        lit("gene").alias("kind"),
    )
    source_dfs = [
        damage_predictions(usable_sources.dbnsfp).select(
            *VARIANT_KEY, is_damaging(settings).alias("damaging")
        )
    ]
    for name, id_column in (("clinvar", "name"), ("hgmd", "id")):
        if name in settings.known_sources:
            source_dfs.append(
                getattr(usable_sources, name)
                .dropna(subset=id_column)
                .select(*VARIANT_KEY, lit(name).alias("kind"))
            )
    for source_df in source_dfs:
        combined = combined.unionByName(source_df, allowMissingColumns=True)
    return (
        combined.filter(has_complete_variant_key())
        .groupBy(*VARIANT_KEY)
        .agg(
            concat_distinct("symbol").alias("genes"),
            impact_name(F.min("impact")).alias("impact"),
            expr("coalesce(bool_or(damaging), true) AS damaging"),
            *(
                expr(f"bool_or(kind <=> '{kind}') AS in_{kind}")
                for kind in ("gene", "clinvar", "hgmd")
            ),
        )
    )


def _annotated_line(settings: FilterSettings) -> Column:
    known_source = expr(
        "CASE WHEN in_clinvar THEN if(in_hgmd, 'both', 'clinvar') WHEN in_hgmd THEN 'hgmd' END"
    )
    is_deleterious = (
        is_carried_call()
        & col("in_gene")
        & (known_source.isNotNull() | (is_rare(settings) & col("damaging")))
    )
    info_values = {
        "GENES=": col("genes"),
        "IMPACT=": col("impact"),
        "KNOWN=": known_source,
    }
    info_entries = (concat(lit(key), value) for key, value in info_values.items())
    added_info = concat_ws(";", *info_entries, when(is_deleterious, "DELETERIOUS"))

    fields = split(vcf.line_text(), "\t", vcf.FORMAT + 1)
    info = concat_ws(
        ";", when(~fields[vcf.INFO].isin(vcf.MISSING, ""), fields[vcf.INFO]), added_info
    )
    updated_line = concat_ws(
        "\t", F.slice(fields, 1, vcf.INFO), info, get(fields, vcf.FORMAT)
    )
    return when(added_info == "", vcf.line_text()).otherwise(updated_line)


def _build_header_lines(lines: DataFrame) -> DataFrame:
    """Return lines starting with "#", inserting the new INFO declarations before each file's first column header."""
    header_lines = lines.filter(col("line").startswith("#"))
    column_headers = header_lines.filter(col("line").startswith(COLUMN_HEADER))
    first_column_headers = column_headers.groupBy("file_id").agg(
        F.min("line_no").alias("line_no")
    )
    declarations = first_column_headers.withColumn(
        "declarations", lit("\n".join(INFO_HEADER_LINES))
    )
    line = concat_ws("\n", "declarations", vcf.line_text())
    return header_lines.join(declarations, first_column_headers.columns, "left").select(
        "file_id", "line_no", line.alias("line")
    )
