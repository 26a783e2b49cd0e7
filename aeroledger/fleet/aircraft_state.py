"""Stateful streaming version of `update`, in which each micro-batch processes only the aircraft sighted in it.

An aircraft's state holds its initial catalog entry, the number of days applied since then, the last applied day, and
its transitions (`turns`): sightings in which a tracked property changed. The state function only compares days and
opaque strings. Entries and change items are then built with the same expressions as in a batch update.
"""

from collections.abc import Iterable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aeroledger import schemas
from aeroledger.fleet import update
from aeroledger.fleet.catalogs import TRACKED_PROPERTIES, leaf
from aeroledger.functions.json_folding import STRICT_JSON_OPTIONS

# State function input: a stored entry or a sighting as JSON `text`, its epoch day, and its tracked values.
EVENT_SCHEMA = "airline string, registration string, delivery long, day int, tracked string, text string"

_STATE_SCHEMA = (
    "stored string, last_day int, tracked string, days long, turns array<string>"
)
_OUTPUT_SCHEMA = "airline string, registration string, stored string, last_day int, days long, turns string, known_turns int"
_STORED_ENTRY_SCHEMA = f"entry_index int, entry {schemas.CATALOG_ENTRY}"
_SIGHTING_SCHEMA = """
    flight_date date, type_code string, full_name string, sub_fleet_code string, cabin_crew_employer string,
    cockpit_crew_employer string, physical_configuration string, wifi string, wifi_provider string, satellite boolean
"""
_AT_START, _NEVER = -1, -(2**31)


def build_initial_events(entries: DataFrame) -> DataFrame:
    """Build one event per stored aircraft to initialize its state from its last catalog entry."""
    return (
        entries.where("entry.registration IS NOT NULL")
        .groupBy("airline", "entry.registration")
        .agg(F.expr("max_by(struct(entry_index, entry), entry_index) AS stored"))
        .selectExpr(
            "airline",
            "registration",
            f"{_AT_START}L AS delivery",
            f"ifnull(unix_date(stored.entry.tracking.last_seen), {_NEVER}) AS day",
            f"to_json({_stored_values_sql()}) AS tracked",
            "to_json(stored) AS text",
        )
    )


def build_sighting_events(sightings: DataFrame, delivery_index: int) -> DataFrame:
    """Build one event per row of `tracked_sightings`. Deliveries are numbered from 0 and applied in that order."""
    sighting_struct = F.struct(*sightings.drop(*update.AIRCRAFT).columns)
    return sightings.withColumn("seen", sighting_struct).selectExpr(
        "airline",
        "registration",
        f"{delivery_index}L AS delivery",
        "unix_date(seen.flight_date) AS day",
        f"to_json({_sighting_values_sql('seen')}) AS tracked",
        "to_json(seen) AS text",
    )


def track_aircraft(events: DataFrame, run_time: datetime) -> DataFrame:
    """Emit the current `entry` and the micro-batch's `new_changes` for each aircraft that the micro-batch updates.

    `entry_index` is the position of the stored entry, or null for a new aircraft.
    """
    state_updates = events.groupBy("airline", "registration").applyInPandasWithState(
        _update_state,
        _OUTPUT_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    previous_values_sql = (
        f"IF(at = 0, {_stored_values_sql()}, {_sighting_values_sql('turns[at - 1]')})"
    )
    change_items_sql = update.change_items(
        "turn.flight_date", previous_values_sql, _sighting_values_sql("turn")
    )
    decoded_columns = {
        "stored": F.from_json("stored", _STORED_ENTRY_SCHEMA, STRICT_JSON_OPTIONS),
        "turns": F.from_json(
            "turns", f"array<struct<{_SIGHTING_SCHEMA}>>", STRICT_JSON_OPTIONS
        ),
        "last_day": F.date_from_unix_date("last_day"),
    }
    aircraft = (
        state_updates.withColumns(decoded_columns)
        .selectExpr(
            "*",
            f"transform(turns, (turn, at) -> IF(at = 0 AND stored IS NULL, array(), {change_items_sql})) AS logged",
            "try_element_at(turns, -1) AS latest",
        )
        .selectExpr(
            "*",
            "latest.*",
            "stored.*",
            "stored.entry_index AS matched_index",
            "latest IS NOT NULL AS refreshed",
            "get(turns, 0).flight_date AS first_day",
            "flatten(logged) AS changes",
            "flatten(slice(logged, known_turns + 1, size(logged))) AS new_changes",
        )
    )
    merged = update.merge_entries(aircraft, run_time)
    return merged.select(
        "airline", "registration", "entry_index", "entry", "new_changes"
    )


def explode_new_changes(updated_aircraft: DataFrame) -> DataFrame:
    """Explode the `new_changes` from `track_aircraft` into rows with the columns of `update.detect_changes`."""
    changes = updated_aircraft.selectExpr(
        "airline", "registration", "inline(new_changes)"
    )
    return changes.withColumn(
        "timestamp", F.col("timestamp").cast("date")
    ).withColumnRenamed("timestamp", "change_date")


def _update_state(
    key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply a micro-batch's events to the state of one aircraft.

    A delivery has at most one event per aircraft and day, so the events are few enough to sort in memory.
    """
    stored_entry, last_day, tracked_values, day_count, transitions = (
        state.get if state.exists else (None, _NEVER, None, 0, [])
    )
    previous_day_count = day_count
    previous_transition_count = len(transitions)
    events = [
        event for batch in batches for event in batch.to_numpy()[:, len(key) :].tolist()
    ]
    for delivery_index, day, event_values, payload in sorted(events):
        if delivery_index == _AT_START:
            stored_entry = payload
            last_day = day
            tracked_values = event_values
        elif day > last_day:
            transitions = (
                transitions
                if event_values == tracked_values
                else [*transitions, payload]
            )
            last_day = day
            tracked_values = event_values
            day_count = day_count + 1
    state.update((stored_entry, last_day, tracked_values, day_count, transitions))
    if day_count > previous_day_count:
        output_row = (
            *key,
            stored_entry,
            last_day,
            day_count,
            f"[{','.join(transitions)}]",
            previous_transition_count,
        )
        yield pd.DataFrame(
            [output_row], columns=_OUTPUT_SCHEMA.split()[::2], dtype=object
        )


def _stored_values_sql() -> str:
    return f"array({', '.join(f'stored.entry.{path}' for path in TRACKED_PROPERTIES)})"


def _sighting_values_sql(sighting: str) -> str:
    return (
        f"array({', '.join(f'{sighting}.{leaf(path)}' for path in TRACKED_PROPERTIES)})"
    )
