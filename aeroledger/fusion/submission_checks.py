"""Validate the identifiers of submitted records against the registry before approval."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.community.store import text_member
from aeroledger.functions.identifiers import (
    is_complete_airframe_id,
    normalize_registration,
)
from aeroledger.operators.joins import join_aggregates
from aeroledger.operators.partitioning import repartition_small_scan
from aeroledger.schemas import IDENTIFIER_KEYS

_RECORD_KEY = ("issue_number", "record_index")
_IDENTIFIER_COMBINATIONS = [
    combo for size in (1, 2, 3) for combo in combinations(IDENTIFIER_KEYS, size)
]


def check_against_registry(records: DataFrame, history: DataFrame) -> DataFrame:
    """Return a `finding` for each form `record`, with the latest registry history row that supports it.

    The finding is 'confirmed' if some row matches one of the record's identifiers and contradicts none, otherwise
    'conflict' if some row matches one, otherwise 'unknown'. Case, hyphens, whitespace and incomplete airframe IDs are
    ignored.

    Registry rows are keyed by which identifiers are non-null and by each subset of their values, then deduplicated to
    the latest row per key. A record looks up every identifier combination, so it joins to at most ten rows however
    common its identifiers are.
    """
    present_identifiers = F.concat_ws(
        "+", *(F.when(F.isnotnull(name), name) for name in IDENTIFIER_KEYS)
    )
    single_keys = [_key(F.lit("any"), [name]) for name in IDENTIFIER_KEYS]
    evidence = F.expr("struct(download_date, row_pos, registration_number) AS evidence")
    registry_index = (
        repartition_small_scan(history)
        .select(
            evidence,
            *(_normalize_identifier(name, F.col(name)) for name in IDENTIFIER_KEYS),
        )
        .select(
            "evidence",
            _keys(
                *single_keys,
                *(
                    _key(present_identifiers, combo)
                    for combo in _IDENTIFIER_COMBINATIONS
                ),
            ),
        )
        .groupBy("key")
        .agg(F.max("evidence").alias("evidence"))
    )
    lookup_keys = records.select(
        *_RECORD_KEY,
        *(_normalize_identifier(name, text_member(name)) for name in IDENTIFIER_KEYS),
    ).select(
        *_RECORD_KEY,
        _keys(
            *single_keys,
            *(
                _key(F.lit("+".join(combo)), combo)
                for combo in _IDENTIFIER_COMBINATIONS
            ),
        ),
    )
    return (
        join_aggregates(lookup_keys, registry_index, ["key"])
        .groupBy(*_RECORD_KEY)
        .agg(
            F.expr(
                "max(struct(key.shape != 'any' AS agrees, evidence)) FILTER (WHERE evidence IS NOT NULL) AS best"
            )
        )
        .selectExpr(
            *_RECORD_KEY,
            "CASE WHEN best.agrees THEN 'confirmed' WHEN best IS NULL THEN 'unknown' ELSE 'conflict' END AS finding",
            "best.evidence.row_pos",
            "best.evidence.registration_number AS registry_registration",
        )
    )


def _normalize_identifier(name: str, value: Column) -> Column:
    normalized = normalize_registration(value)
    return (
        F.when(is_complete_airframe_id(normalized), normalized)
        if name == "airframe_id"
        else normalized
    ).alias(name)


def _key(key_type: Column, key_columns: list[str] | tuple[str, ...]) -> Column:
    """Build a join key from `key_type` and the values of `key_columns`; null if all of those values are null."""
    values = F.array(
        *(
            F.col(name) if name in key_columns else F.lit(None)
            for name in IDENTIFIER_KEYS
        )
    )
    return F.when(
        F.coalesce(*key_columns).isNotNull(),
        F.struct(key_type.alias("shape"), values.alias("values")),
    )


def _keys(*keys: Column) -> Column:
    return F.explode_outer(F.array_distinct(F.array_compact(F.array(*keys)))).alias(
        "key"
    )
