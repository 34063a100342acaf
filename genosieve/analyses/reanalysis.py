"""Impact of known-variant database updates on previously issued reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr

from genosieve.operators.annotation import build_annotation
from genosieve.operators.filtering import is_rare, classify_variants
from genosieve.operators.joins import skew_join
from genosieve.operators.screens import VariantScreen
from genosieve.schema import VARIANT_KEY
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.sources.annotations import AnnotationSources
from genosieve.storage.working import materialize


def find_changed_findings(
    carrier_calls: DataFrame,
    sources: AnnotationSources,
    old_known: DataFrame,
    new_known: DataFrame,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the findings "gained" or "lost" per biospecimen when `new_known` replaces `old_known`.

    A finding can change only if its variant is in exactly one of the two sets and does not already pass as rare and
    damaging. Calls and annotations are prefiltered to the changed variants, which avoids running the filter twice.
    """
    flagged = old_known.selectExpr(*VARIANT_KEY, "false AS now").union(
        new_known.selectExpr(*VARIANT_KEY, "true AS now")
    )
    changed_variants = materialize(
        flagged.groupBy(*VARIANT_KEY)
        .agg(
            expr(
                "CASE WHEN bool_and(now) THEN 'gained' WHEN NOT bool_or(now) THEN 'lost' END AS difference"
            )
        )
        .filter("difference IS NOT NULL")
    )
    prefilter = VariantScreen.of(changed_variants)
    annotation = build_annotation(
        sources.with_known_sources(()).map(lambda _, df: prefilter.apply(df))
    )
    classifications = classify_variants(annotation, settings).join(
        changed_variants, list(VARIANT_KEY)
    )
    carriers = (
        prefilter.apply(carrier_calls.filter("biospecimen_id IS NOT NULL"))
        .groupBy("biospecimen_id", *VARIANT_KEY)
        .agg(bool_or(is_rare(settings)).alias("rare"))
    )
    changed_findings = skew_join(carriers, classifications, VARIANT_KEY).filter(
        "NOT (rare AND damaging)"
    )
    return changed_findings.select("biospecimen_id", *VARIANT_KEY, "difference")
