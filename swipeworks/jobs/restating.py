"""Restate the published day lookup as update batches arrive, and keep a change log.

The log is written ahead of the lookup and the swipes. The log and the swipes table both record
their applied batches, so a repeated or resumed run only does the outstanding work.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from swipeworks.jobs.loading import add_version_columns
from swipeworks.jobs.lookups import write_day_counts
from swipeworks.operators.ranking import latest_by_key
from swipeworks.operators.skew import Lookup
from swipeworks.sources.scratch import materialize
from swipeworks.sources.tables import Table
from swipeworks.sources.warehouse import Warehouse

_DAY_POI_KEYS = ["swipe_date", "poi_name"]


def restate_counts(updates: DataFrame, warehouse: Warehouse) -> None:
    """Apply complete batches in ascending order to the swipes and the day lookup.

    The lookup must cover all of the swipes' years. Each changed count is logged with its before and
    after values. Previously applied batches are skipped. A new batch numbered below an applied one
    is rejected, as it would invalidate the log. After an interruption, rerun with at least the same
    batches.
    """
    log = warehouse.restatements
    incoming = set(_collect_distinct(updates, "batch_no"))
    logged = _get_applied_batches(log)
    if late := [batch for batch in incoming - logged if logged and batch < max(logged)]:
        raise ValueError(
            f"batches {sorted(late)} come after batch {max(logged)} was applied"
        )
    if unfinished := logged - _get_applied_batches(warehouse.swipes) - incoming:
        raise ValueError(
            f"batches {sorted(unfinished)} were begun and must be given again"
        )
    _apply_logged_batches(updates, warehouse)
    if new_batches := incoming - logged:
        changes = _compute_count_changes(
            updates.filter(col("batch_no").isin(*new_batches)), warehouse
        )
        log.append(changes, {"batches": sorted(logged | new_batches)})
        _apply_logged_batches(updates, warehouse)


def _compute_count_changes(updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    key_expr = f"struct({', '.join(warehouse.swipes.key)}) AS swipe"
    latest = latest_by_key(updates, [*warehouse.swipes.key, "batch_no"], ["update_id"])
    versions = materialize(
        latest.selectExpr(key_expr, "source_year", "batch_no", *_DAY_POI_KEYS)
    )
    years = _collect_distinct(versions, "source_year")
    stored = warehouse.swipes.read_versions(years).selectExpr("*", key_expr)
    affected = Lookup(versions.select("swipe").distinct(), ["swipe"]).join(
        stored, "left_semi"
    )
    baseline = warehouse.swipes.newest(affected).select("swipe", *_DAY_POI_KEYS)

    previous_poi_expr = (
        "lag(poi_name) OVER (PARTITION BY swipe ORDER BY batch_no) AS earlier_name"
    )
    deltas = materialize(
        versions.unionByName(baseline, allowMissingColumns=True)
        .selectExpr("*", previous_poi_expr)
        .filter("batch_no IS NOT NULL")
        .selectExpr("batch_no", "swipe_date", "stack(2, poi_name, 1, earlier_name, -1)")
        .toDF("batch_no", *_DAY_POI_KEYS, "step")
        .groupBy("batch_no", *_DAY_POI_KEYS)
        .agg(expr("sum(step) AS step"))
        .filter("poi_name IS NOT NULL AND step <> 0")
    )
    published = warehouse.poi_days.require().read(
        _collect_distinct(deltas, "year(swipe_date)")
    )
    running_sum_expr = (
        f"sum(step) OVER (PARTITION BY {', '.join(_DAY_POI_KEYS)} ORDER BY batch_no)"
    )
    return (
        deltas.join(published, _DAY_POI_KEYS, "left")
        .selectExpr(
            "*", f"coalesce(access_count, 0) + {running_sum_expr} AS count_after"
        )
        .selectExpr("*", "count_after - step AS count_before")
    )


def _apply_logged_batches(updates: DataFrame, warehouse: Warehouse) -> None:
    logged = _get_applied_batches(warehouse.restatements)
    metadata = {"batches": sorted(logged)}
    if not (pending := logged - _get_applied_batches(warehouse.swipes)):
        return
    is_pending = col("batch_no").isin(*pending)
    changes = warehouse.restatements.read().filter(is_pending)
    years = _collect_distinct(changes, "year(swipe_date)")
    restated = changes.selectExpr(
        *_DAY_POI_KEYS, "count_after AS access_count", "batch_no"
    )
    counts = warehouse.poi_days.read(years).unionByName(
        restated, allowMissingColumns=True
    )
    latest_counts = latest_by_key(counts, _DAY_POI_KEYS, ["batch_no"]).filter(
        "access_count > 0"
    )
    write_day_counts(latest_counts, warehouse, years)
    warehouse.swipes.upsert(add_version_columns(updates.filter(is_pending)), metadata)


def _get_applied_batches(table: Table) -> set[int]:
    return set(table.notes().get("batches", []))


def _collect_distinct(df: DataFrame, low_cardinality_expr: str) -> list[int]:
    return [
        value for (value,) in df.selectExpr(low_cardinality_expr).distinct().collect()
    ]
