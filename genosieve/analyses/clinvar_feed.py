"""ClinVar change feed processing: current state, version history and point-in-time lookups.

Changes to each `name` are ordered by `changed_at`, then `change_id`. Publication time is ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct

from genosieve.functions.annotations import is_pathogenic
from genosieve.functions.variants import has_complete_variant_key
from genosieve.operators.joins import skew_join
from genosieve.operators.ordered import (
    min_after,
    sum_before,
    time_block,
    with_running_aggregates,
)
from genosieve.operators.screens import VariantScreen
from genosieve.schema import VARIANT_KEY
from genosieve.storage.working import materialize

ASSERTION_COLUMNS = (*VARIANT_KEY, "name", "clin_sig", "conditions", "geneinfo")


def is_valid_change() -> Column:
    """Return whether a change has an assertion name and is an upsert or a delete. Never null."""
    return expr(
        "name IS NOT NULL AND coalesce(change_type IN ('upsert', 'delete'), false)"
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each `name`."""
    payload = [
        "changed_at",
        "change_id",
        "change_type",
        *(name for name in ASSERTION_COLUMNS if name != "name"),
    ]
    latest = max_by(struct(*payload), struct("changed_at", "change_id"))
    return (
        changes.filter(is_valid_change())
        .groupBy("name")
        .agg(latest.alias("last"))
        .select("name", "last.*")
    )


def apply_changes(clinvar: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to all `clinvar` rows of each changed `name`. Unchanged rows have a null `changed_at`."""
    unchanged = skew_join(clinvar, latest_changes.select("name"), ["name"], "left_anti")
    upserted = latest_changes.filter("change_type = 'upsert'").select(
        *ASSERTION_COLUMNS, "changed_at"
    )
    return upserted.unionByName(unchanged, allowMissingColumns=True)


def build_assertion_history(clinvar: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of named assertions over [`valid_from`, `valid_to`). Null means unbounded."""
    valid = changes.filter(is_valid_change())
    version = struct("change_type", *VARIANT_KEY, is_pathogenic().alias("pathogenic"))
    # Keep only the last change per name and timestamp; earlier ones would have zero-length validity intervals.
    deduplicated = valid.groupBy("name", "changed_at").agg(
        max_by(version, "change_id").alias("version")
    )
    intervals = with_running_aggregates(
        deduplicated,
        ["name"],
        ["changed_at"],
        time_block("changed_at"),
        valid_to=min_after(col("changed_at")),
    )
    upserted = intervals.selectExpr(
        "name", "version.*", "changed_at AS valid_from", "valid_to"
    ).filter("change_type = 'upsert'")
    first_changes = valid.groupBy("name").agg(F.min("changed_at").alias("valid_to"))
    snapshot = (
        clinvar.filter("name IS NOT NULL")
        .select("name", *VARIANT_KEY, is_pathogenic().alias("pathogenic"))
        .distinct()
    )
    initial_versions = skew_join(snapshot, first_changes, ["name"], "left")
    return upserted.drop("change_type").unionByName(
        initial_versions, allowMissingColumns=True
    )


def get_pathogenicity_at_call_time(
    carried: DataFrame, deliveries: DataFrame, history: DataFrame
) -> DataFrame:
    """Return, per file and carried variant, whether it was pathogenic at call time and whether it is now.

    A range join of calls to versions would multiply the rows. Instead, versions become +1 and -1 deltas on the
    variant's timeline, and a running sum gives the number of active assertions at each call time.
    """
    delta_sql = "inline(array(struct(valid_from AS instant, 1 AS step), struct(valid_to AS instant, -1 AS step)))"
    deltas = materialize(
        history.filter(col("pathogenic") & has_complete_variant_key())
        .selectExpr(*VARIANT_KEY, delta_sql)
        .filter("step = 1 OR instant IS NOT NULL")
    )
    current_status = deltas.groupBy(*VARIANT_KEY).agg(
        expr("sum(step) > 0 AS pathogenic_now")
    )
    file_variants = (
        VariantScreen.of(deltas)
        .apply(carried)
        .select("file_id", *VARIANT_KEY)
        .distinct()
    )
    timestamped = skew_join(
        file_variants,
        deliveries.selectExpr("file_id", "called_at AS instant"),
        ["file_id"],
    )
    calls = materialize(skew_join(timestamped, current_status, VARIANT_KEY))

    timeline = (
        deltas.unionByName(calls.selectExpr(*VARIANT_KEY, "instant", "0 AS step"))
        .groupBy(*VARIANT_KEY, "instant")
        .agg(F.sum("step").alias("step"))
    )
    block = coalesce(time_block("instant"), lit(-(1 << 62)))
    running_sums = with_running_aggregates(
        timeline, VARIANT_KEY, ["instant"], block, open_before=sum_before(col("step"))
    )
    return (
        skew_join(calls, running_sums, [*VARIANT_KEY, "instant"])
        .selectExpr(
            "file_id",
            *VARIANT_KEY,
            "instant AS called_at",
            "open_before + step > 0 AS pathogenic_then",
            "pathogenic_now"
        )
        .filter("pathogenic_then OR pathogenic_now")
    )
