"""Historical and point-in-time queries over the change logs of catalog entries."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.fleet.catalogs import TRACKED_PROPERTIES, select_entry_fields, leaf
from aeroledger.functions.times import parse_leading_date


def compute_wifi_rollout(fleet: DataFrame) -> DataFrame:
    """Count high-speed wifi upgrades and downgrades per airline and month, with the cumulative net change."""
    wifi_changes = (
        select_entry_fields(fleet, "registration", "history")
        .selectExpr("airline", "registration", "inline(history)")
        .filter(
            "property = 'connectivity.wifi' AND (old_value <=> 'high-speed') != (new_value <=> 'high-speed')"
        )
        .select(
            "airline",
            "registration",
            parse_leading_date("timestamp").alias("day"),
            "old_value",
            "new_value",
        )
        .dropna(subset=["registration", "day"])
        .distinct()
    )
    return (
        wifi_changes.groupBy("airline", F.expr("trunc(day, 'month') AS month_start"))
        .agg(
            F.expr("count_if(new_value = 'high-speed') AS upgrades"),
            F.expr("count_if(old_value = 'high-speed') AS downgrades"),
        )
        .selectExpr(
            "*",
            "sum(upgrades - downgrades) OVER (PARTITION BY airline ORDER BY month_start) AS net_to_date",
        )
    )


def get_state_as_of(fleet: DataFrame, day: date) -> DataFrame:
    """Return each aircraft's tracked properties as of the end of `day` by rolling back all later changes."""

    def add_sort_keys(item: Column, index: Column) -> Column:
        return F.struct(
            parse_leading_date(item["timestamp"]).alias("day"),
            index.alias("place"),
            item.alias("item"),
        )

    def value_as_of_sql(path: str) -> str:
        first_change = (
            f"get(filter(later, change -> change.item.property = '{path}'), 0)"
        )
        return f"IF({first_change} IS NULL, {leaf(path)}, {first_change}.item.old_value) AS {leaf(path)}"

    is_later_change = (
        f"change.day > DATE '{day}' AND change.item.property IN {TRACKED_PROPERTIES}"
    )
    return (
        select_entry_fields(
            fleet, "registration", "tracking.first_seen", "history", *TRACKED_PROPERTIES
        )
        .filter(f"first_seen IS NULL OR first_seen <= DATE '{day}'")
        .withColumn("history", F.transform("history", add_sort_keys))
        .selectExpr(
            "*", f"sort_array(filter(history, change -> {is_later_change})) AS later"
        )
        .selectExpr(
            "airline",
            "entry_index",
            "registration",
            *map(value_as_of_sql, TRACKED_PROPERTIES),
            "greatest(size(later), 0) AS changes_undone",
        )
    )
