"""Catalogue of governed metrics. Each has a single definition so that reporting is consistent."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.metrics import baskets, cold_chain, handling, orders, outlets, sales
from larder.models.catalog import MODELS, read_period
from larder.operators.frames import union_with_label
from larder.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Metric:
    """A metric definition, named after the function that computes it from the ``source`` table for a period.

    ``control_column`` is the result column that is summed to produce a run's control total.
    """

    compute: Callable[[DataFrame, date, date], DataFrame]
    source: str
    control_column: str
    owner: str
    grain: str
    definition: str
    exclusions: str
    limits: str

    @property
    def name(self) -> str:
        """The name used to look up and run the metric."""
        return self.compute.__name__


_METRICS = (
    Metric(
        sales.gross_sales_by_channel,
        source="fact_sales",
        control_column="line_count",
        owner="Finance",
        grain="Business day and the outlet's channel at the time of sale",
        definition="Unit price times quantity sold, before discount and tax. Returns subtract.",
        exclusions="Redelivered copies of a line, and lines without a sale time.",
        limits="Lines whose outlet had no version at the time fall under a null channel. "
        "It does not agree with Finance's weekly report; the gap bridge shows why.",
    ),
    Metric(
        sales.units_sold_eaches,
        source="fact_sales",
        control_column="units_sold_eaches",
        owner="Sales Operations",
        grain="Business day",
        definition="Single items sold, with each case counted at the size it had when it was sold.",
        exclusions="Lines without a sale time, and case lines whose product had no case size.",
        limits="The old till layout states no unit, so cases sold under it count as one item each.",
    ),
    Metric(
        baskets.basket_count,
        source="fact_sales",
        control_column="basket_count",
        owner="Sales Operations",
        grain="Business day and the outlet's channel at the time of sale",
        definition="The exact number of distinct shopping trips.",
        exclusions="Lines without a sale time or a basket id.",
        limits="A basket that spans days or channels counts in each, so rows must not be added up.",
    ),
    Metric(
        cold_chain.cold_chain_excursion_rate,
        source="fact_cold_chain_reading",
        control_column="excursion_readings",
        owner="Supply Chain Operations",
        grain="Site name, telemetry vendor and UTC month",
        definition="The share of van readings warmer than 8 Celsius. Readings colder than 2 are shown apart.",
        exclusions="Sensor dropouts, readings without a time, and the end day after its first instant.",
        limits="It counts readings, not trips. Gateway outages and lost files thin it out. "
        "No feed names a carrier, so it cannot be split by one.",
    ),
    Metric(
        handling.warehouse_cycle_time_proxy,
        source="fact_wms_scan_event",
        control_column="days",
        owner="Supply Chain Operations",
        grain="Site name",
        definition="Minutes from a day's median receive scan to its median dispatch scan, averaged over days.",
        exclusions="Days on which a site has no receive scan or no dispatch scan.",
        limits="It follows no goods and may be negative, so it must not be used to rank sites.",
    ),
    Metric(
        outlets.channel_reclassification_history,
        source="dim_outlet",
        control_column="is_current",
        owner="Sales Operations",
        grain="One change of one outlet",
        definition="Each time the outlet master moved an outlet from one channel to another.",
        exclusions="First versions, changes to or from an unknown channel, and the end day after its first instant.",
        limits="It follows the master. Tills may go on reporting the old channel.",
    ),
    Metric(
        orders.order_value_by_source_system,
        source="orders_current",
        control_column="orders",
        owner="Finance",
        grain="Source system",
        definition="The number of orders placed in the period, and their mean and total gross value.",
        exclusions="Deleted orders, and orders without a readable order date.",
        limits="PARTNER_API values include freight and are not corrected, so the sources are not comparable.",
    ),
    Metric(
        orders.service_level,
        source="orders_current",
        control_column="delivered_on_time",
        owner="Supply Chain Operations",
        grain="The whole period",
        definition="The share of due orders that were delivered on or before their requested date.",
        exclusions="Deleted orders, and orders due less than two days before the newest order date.",
        limits="An order's last update stands in for its delivery time. "
        "A source that never reports DELIVERED scores zero.",
    ),
)
METRICS = {metric.name: metric for metric in _METRICS}
SOURCE_TABLES = tuple(dict.fromkeys(metric.source for metric in _METRICS))

# Completeness is measured on the raw input and has no period, so it is documented here but run as a report.
_COMPLETENESS_ENTRY = """\
## Are the figures complete?

The report `feed_completeness_report` lists the days whose rows differ from the manifest, the days on which a
gateway was silent, and the extent of each change log.

- Grain: One finding on one feed and day
- Source: The six raw feeds and the manifest
- Owner: Data Engineering
- Limits: Change logs have no manifest, so their row counts cannot be checked. A day that is neither delivered
  nor listed shows only in `feed_missing_days`.
"""


def run_metric(warehouse: Warehouse, name: str, start: date, end: date) -> DataFrame:
    """Compute the named metric from the warehouse tables for the given period."""
    if name not in METRICS:
        raise ValueError(
            f"There is no metric {name!r}. Choose from: {', '.join(METRICS)}"
        )
    return METRICS[name].compute(
        read_period(warehouse, METRICS[name].source, start, end), start, end
    )


def run_catalogue(warehouse: Warehouse, start: date, end: date) -> DataFrame:
    """Run all metrics on the same table versions and return each metric's row count and control total."""
    tables = {name: read_period(warehouse, name, start, end) for name in SOURCE_TABLES}

    def summarize_metric(metric: Metric) -> DataFrame:
        return metric.compute(tables[metric.source], start, end).agg(
            F.lit(start).alias("start_date"),
            F.lit(end).alias("end_date"),
            F.count("*").alias("result_rows"),
            F.coalesce(
                F.sum(F.col(metric.control_column).cast("long")), F.lit(0)
            ).alias("control_total"),
            F.lit(metric.definition).alias("definition"),
        )

    return union_with_label(
        "metric", {name: summarize_metric(metric) for name, metric in METRICS.items()}
    )


def describe_catalogue() -> str:
    """Render the catalogue as Markdown."""
    entries = [
        f"## {metric.name}\n\n{metric.definition}\n\n"
        f"- Grain: {metric.grain}\n"
        f"- Source: {MODELS[metric.source].layer}.{metric.source}\n"
        f"- Owner: {metric.owner}\n"
        f"- Left out: {metric.exclusions}\n"
        f"- Limits: {metric.limits}\n"
        for metric in _METRICS
    ]
    return "\n".join(["# Governed metrics\n", *entries, _COMPLETENESS_ENTRY])
