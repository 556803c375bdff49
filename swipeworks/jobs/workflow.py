"""Entry point for the batch pipeline: load swipes, build documents and lookups, run queries."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from swipeworks.functions.dates import YEARS
from swipeworks.jobs import derived, loading, lookups, serving
from swipeworks.jobs.calendar import build_calendar, calendar_coverage
from swipeworks.sources.scratch import scratch_block
from swipeworks.sources.warehouse import Warehouse

BUILD_STEPS = (
    "load",
    "calendar",
    "cards",
    "pois",
    "poi_years",
    "day_lookup",
    "card_lookup",
)
QUERY_STEPS = ("daily", "daily_calendar", "least", "least_with_zeros", "both")
STEPS = (*BUILD_STEPS, "refresh", *QUERY_STEPS, "requests")

_REQUIRED_ARGS_BY_STEP = {
    "daily": ("poi", "month"),
    "daily_calendar": ("poi", "month"),
    "least": ("day",),
    "least_with_zeros": ("day",),
    "both": ("poi_pair",),
    "requests": ("requests",),
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QueryParams:
    """Query parameters. Only those used by the selected steps are required."""

    poi: str | None = None
    month: tuple[int, int] | None = None
    day: date | None = None
    poi_pair: tuple[str, str] | None = None
    requests: DataFrame | None = None


def run_steps(
    spark: SparkSession,
    root: str,
    steps: Iterable[str],
    *,
    mini: bool = False,
    **inputs,
) -> Warehouse:
    """Call `run_workflow` on the dataset under `root`. `mini` loads each file's first lines."""
    if mini and inputs.get("lines") is not None:
        inputs["lines"] = loading.limit_lines_per_year(
            inputs["lines"], inputs.get("years", YEARS)
        )
    warehouse = Warehouse(spark, root, "mini" if mini else "full")
    run_workflow(warehouse, steps, **inputs)
    return warehouse


def run_workflow(
    warehouse: Warehouse,
    steps: Iterable[str],
    *,
    lines: DataFrame | None = None,
    questions: QueryParams = QueryParams(),
    years: Sequence[int] = YEARS,
) -> None:
    """Run the selected steps in `STEPS` order.

    `years` selects the years to load, to rebuild in the POI documents and the day lookup, and to
    add to the standard calendar. Steps communicate only through stored tables and each publishes
    its output atomically, so an interrupted run can safely be restarted.
    """
    steps = _sort_steps(steps)
    _validate_arguments(steps, lines, questions)
    date_range = date(min(*YEARS, *years), 1, 1), date(max(*YEARS, *years), 12, 31)
    actions = {
        "load": lambda: loading.load_years(lines, warehouse, years),
        "calendar": lambda: build_calendar(warehouse, *date_range),
        "cards": lambda: derived.build_cards(warehouse),
        "pois": lambda: derived.build_pois(warehouse, years),
        "poi_years": lambda: derived.build_poi_years(warehouse),
        "day_lookup": lambda: lookups.index_days(warehouse, years),
        "card_lookup": lambda: lookups.index_cards(warehouse),
        "refresh": lambda: derived.refresh(warehouse),
        "requests": lambda: serving.serve_requests(questions.requests, warehouse),
    }
    for step in steps:
        _log.info("running step %s", step)
        with scratch_block(warehouse.spark):
            if step in actions:
                actions[step]()
            else:
                warehouse.answers[step].replace(_run_query(step, warehouse, questions))


def summarize_steps(
    warehouse: Warehouse, steps: Iterable[str] = BUILD_STEPS + QUERY_STEPS
) -> DataFrame:
    """Count the rows or documents in each step's stored output, and the swipes they represent."""
    summaries = [
        _step_output_counts(step, warehouse).selectExpr(
            f"'{step}' AS step",
            "count(*) AS row_count",
            "coalesce(sum(swipes), 0) AS swipe_count",
        )
        for step in _sort_steps(steps)
    ]
    return reduce(DataFrame.unionByName, summaries)


def _sort_steps(steps: Iterable[str]) -> list[str]:
    selected = set(steps)
    if not selected or not selected <= set(STEPS):
        raise ValueError(
            f"choose steps from {', '.join(STEPS)}; got {sorted(selected)}"
        )
    return [step for step in STEPS if step in selected]


def _validate_arguments(
    steps: list[str], lines: DataFrame | None, questions: QueryParams
) -> None:
    if "load" in steps and lines is None:
        raise ValueError("step load needs lines")
    for step in steps:
        for argument in _REQUIRED_ARGS_BY_STEP.get(step, ()):
            if getattr(questions, argument) is None:
                raise ValueError(f"step {step} needs {argument}")


def _run_query(step: str, warehouse: Warehouse, questions: QueryParams) -> DataFrame:
    if step == "both":
        return serving.cards_visiting_both(warehouse, *questions.poi_pair)
    if step in ("daily", "daily_calendar"):
        whole_calendar = step == "daily_calendar"
        return serving.daily_accesses(
            warehouse, questions.poi, *questions.month, whole_calendar
        )
    return serving.least_visited(
        warehouse, questions.day, with_zeros=step == "least_with_zeros"
    )


def _step_output_counts(step: str, warehouse: Warehouse) -> DataFrame:
    """Return the swipe count, as `swipes`, of each row or document in the step's output."""
    if step == "load":
        return warehouse.swipes.read().selectExpr("1 AS swipes")
    if step == "calendar":
        coverage = calendar_coverage(warehouse.calendar.read(), warehouse.swipes.read())
        return coverage.selectExpr("swipe_count AS swipes")
    if step in ("pois", "poi_years"):
        table = warehouse.pois if step == "pois" else warehouse.poi_years
        documents = table.read().groupBy(*table.partition_by, "poi_name")
        return documents.agg(expr("sum(size(swipes.swipe_date)) AS swipes"))
    if step == "day_lookup":
        return warehouse.poi_days.read().selectExpr("access_count AS swipes")
    if step == "card_lookup":
        return warehouse.poi_cards.read().selectExpr("0 AS swipes")
    if step == "requests":
        return warehouse.request_log.read().selectExpr("swipe_count AS swipes")
    if step == "refresh":
        raise ValueError("step refresh has no output of its own")
    if step in ("cards", "both"):
        table = warehouse.cards if step == "cards" else warehouse.answers[step]
        return (
            table.read()
            .filter("first_position = 0")
            .selectExpr("entry_count AS swipes")
        )
    return warehouse.answers[step].read().selectExpr("access_count AS swipes")
