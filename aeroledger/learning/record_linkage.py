"""Link submissions to registry airframes by their descriptive tags rather than their stated identifiers."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.community.store import text_member
from aeroledger.community.tags import extract_tags
from aeroledger.functions.identifiers import is_complete_airframe_id, normalize_owner
from aeroledger.functions.json_values import to_cell_text
from aeroledger.learning.outcome import ModelResult
from aeroledger.linkage.identifiers import prefixed_identifiers
from aeroledger.operators.joins import join_aggregates
from aeroledger.operators.partitioning import repartition_small_scan
from aeroledger.schemas import IDENTIFIER_KEYS
from aeroledger.session import run_concurrently
from aeroledger.workspace import materialize

# Maps each tag that describes an airframe to the registry column it is compared with.
TAG_TO_REGISTRY_COLUMN = {
    "model": "aircraft_model",
    "serial_number": "serial_number",
    "operator": "registrant_name",
}

# Serial numbers are also fuzzy-matched on single-character deletions, which tolerates one substitution, deletion,
# insertion or transposition. Serials below the minimum length would produce too many false matches.
FUZZY_SERIAL_TAG = "near_serial_number"
MIN_FUZZY_SERIAL_LENGTH = 5

MIN_PROBABILITY = 0.5

# One in this many files is assigned to the holdout set.
HOLDOUT_MODULUS = 4

_RECORD_KEY = ["file_path", "record_index"]

_EXACT_COMBINATIONS = [
    tags
    for size in range(len(TAG_TO_REGISTRY_COLUMN))
    for tags in combinations(TAG_TO_REGISTRY_COLUMN, size + 1)
]
_FUZZY_COMBINATIONS = [
    tuple(tag.replace("serial_number", FUZZY_SERIAL_TAG) for tag in tags)
    for tags in _EXACT_COMBINATIONS
    if "serial_number" in tags
]

# All tag combinations, weakest first. The `strength` column encodes a combination as its index in this list.
_COMBINATIONS = sorted(
    _EXACT_COMBINATIONS + _FUZZY_COMBINATIONS,
    key=lambda tags: (len(tags), FUZZY_SERIAL_TAG not in tags, tags),
)


def link_submissions(stored: DataFrame, history: DataFrame) -> ModelResult:
    """For each stored record, return the airframe matched by its identifiers and the one linked by its tags.

    A tag combination yields a candidate only if it matches exactly one airframe, so each record has at most one
    candidate per combination and serial variant, however common its model or operator. Records with identifiers serve
    as training data to estimate the match `probability` of each tag agreement pattern, and the most probable candidate
    is linked. The `finding` is 'confirmed', 'disputed' (the two airframes differ), 'recovered' (no usable identifier)
    or 'unlinked'. The report gives precision and coverage on the holdout files, plus coverage among records that have
    a serial number.
    """
    submissions, airframes = run_concurrently(
        stored.sparkSession,
        lambda: materialize(_extract_submission_features(stored)),
        lambda: _extract_airframe_features(history),
    )
    labelled = materialize(
        submissions.hint("merge").join(
            _match_by_identifiers(submissions, airframes), _RECORD_KEY, "left"
        )
    )
    candidates = materialize(_generate_candidates(labelled, airframes))
    pattern_probabilities = (
        candidates.filter("stated_airframe_id IS NOT NULL AND NOT held_out")
        .groupBy("given", "agreeing")
        .agg(
            F.expr(
                "(count_if(airframe_id = stated_airframe_id) + 1) / (count(*) + 2) AS probability"
            )
        )
    )
    # Safe to broadcast: there is at most one pattern per pair of subsets of the compared tags.
    links = (
        candidates.join(F.broadcast(pattern_probabilities), ["given", "agreeing"])
        .filter(f"probability > {MIN_PROBABILITY}")
        .groupBy(*_RECORD_KEY)
        .agg(F.expr("max(struct(probability, airframe_id, agreeing)) AS link"))
    )
    finding_expr = """
        CASE
            WHEN link IS NULL THEN 'unlinked'
            WHEN stated_airframe_id IS NULL THEN 'recovered'
            WHEN stated_airframe_id = link.airframe_id THEN 'confirmed'
            ELSE 'disputed'
        END AS finding
    """
    rows = (
        labelled.hint("merge")
        .join(links, _RECORD_KEY, "left")
        .selectExpr(
            *_RECORD_KEY,
            "stated_airframe_id",
            "link.airframe_id AS linked_airframe_id",
            "link.probability",
            "array_join(link.agreeing, '+') AS evidence",
            "serial_number IS NOT NULL AS gives_serial_number",
            "held_out",
            finding_expr,
        )
    )
    report = rows.filter("held_out AND stated_airframe_id IS NOT NULL").selectExpr(
        "count(*) AS held_out_records",
        "try_divide(count_if(finding = 'confirmed'), count(linked_airframe_id)) AS precision",
        "try_divide(count(linked_airframe_id), count(*)) AS coverage",
        "avg(int(linked_airframe_id IS NOT NULL)) FILTER (WHERE gives_serial_number) AS coverage_with_serial_number",
    )
    return ModelResult(rows, report)


def _extract_submission_features(stored: DataFrame) -> DataFrame:
    tagged = stored.withColumn("tags", extract_tags(F.col("record")))
    return tagged.select(
        *_RECORD_KEY,
        prefixed_identifiers(*map(text_member, IDENTIFIER_KEYS)),
        F.expr(f"pmod(xxhash64(file_path), {HOLDOUT_MODULUS}) = 0 AS held_out"),
        *(
            normalize_owner(to_cell_text(F.col("tags")[tag])).alias(tag)
            for tag in TAG_TO_REGISTRY_COLUMN
        ),
    )


def _extract_airframe_features(history: DataFrame) -> DataFrame:
    features = (
        repartition_small_scan(history)
        .filter(is_complete_airframe_id("airframe_id"))
        .select(
            "airframe_id",
            F.struct("download_date", "row_pos").alias("listed"),
            prefixed_identifiers(*IDENTIFIER_KEYS),
            *(
                normalize_owner(column).alias(tag)
                for tag, column in TAG_TO_REGISTRY_COLUMN.items()
            ),
        )
    )
    return materialize(features)


def _match_by_identifiers(submissions: DataFrame, airframes: DataFrame) -> DataFrame:
    """Match each record to the latest airframe for its identifiers, if all those found in the registry agree."""
    latest_airframes = (
        airframes.selectExpr(
            "airframe_id", "listed", "explode(identifiers) AS identifier"
        )
        .groupBy("identifier")
        .agg(F.expr("max_by(airframe_id, listed) AS airframe_id"))
    )
    return (
        join_aggregates(
            submissions.selectExpr(*_RECORD_KEY, "explode(identifiers) AS identifier"),
            latest_airframes,
            ["identifier"],
            "inner",
        )
        .groupBy(*_RECORD_KEY)
        .agg(
            F.expr(
                "IF(min(airframe_id) = max(airframe_id), min(airframe_id), NULL) AS stated_airframe_id"
            )
        )
    )


def _generate_candidates(submissions: DataFrame, airframes: DataFrame) -> DataFrame:
    """Return one row per record and candidate airframe, with the tags provided (`given`) and matched (`agreeing`).

    Expanding every serial variant in every combination would mean sorting about forty blocking keys per history row.
    To limit this, airframe attributes are deduplicated first, and a variant is combined with other tags only if some
    record shares it. Every airframe with such a variant is retained, so no key is wrongly treated as unique.
    """
    max_serial_length = airframes.agg(F.max(F.length("serial_number"))).first()[0] or 0
    present_tags_sql = ", ".join(
        f"IF({tag} IS NULL, NULL, '{tag}')" for tag in TAG_TO_REGISTRY_COLUMN
    )
    records = submissions.withColumn(
        "given", F.expr(f"concat_ws('+', {present_tags_sql})")
    )
    record_variants = _explode_serial_variants(records, max_serial_length)
    airframe_attributes = airframes.select(
        "airframe_id", *TAG_TO_REGISTRY_COLUMN
    ).distinct()
    shared_variants = join_aggregates(
        _explode_serial_variants(airframe_attributes, max_serial_length),
        record_variants.select(FUZZY_SERIAL_TAG).distinct(),
        [FUZZY_SERIAL_TAG],
        "semi",
    )
    unique_airframe_keys = (
        _build_blocking_keys(airframe_attributes, _EXACT_COMBINATIONS)
        .unionByName(_build_blocking_keys(shared_variants, _FUZZY_COMBINATIONS))
        .groupBy("strength", "clue")
        .agg(
            F.expr("min(airframe_id) AS airframe_id"),
            F.expr("min(airframe_id) = max(airframe_id) AS is_unique"),
        )
        .filter("is_unique")
    )
    record_keys = _build_blocking_keys(records, _EXACT_COMBINATIONS).unionByName(
        _build_blocking_keys(record_variants, _FUZZY_COMBINATIONS)
    )
    return (
        join_aggregates(
            record_keys, unique_airframe_keys, ["strength", "clue"], "inner"
        )
        .groupBy(*_RECORD_KEY, "stated_airframe_id", "held_out", "given", "airframe_id")
        .agg(
            F.lit([list(tags) for tags in _COMBINATIONS])[F.max("strength")].alias(
                "agreeing"
            )
        )
    )


def _explode_serial_variants(df: DataFrame, max_serial_length: int) -> DataFrame:
    """Return one row for the original serial number and one for each distinct single-character deletion.

    Variants are stored as hashes. Serials at least two characters longer than the longest registered serial cannot
    match and are skipped.
    """
    deletion_hash = "xxhash64(overlay(serial_number, '', place, 1))"
    variants_expr = (
        f"transform(sequence(1, length(serial_number) + 1), place -> {deletion_hash})"
    )
    eligible_df = df.filter(
        F.length("serial_number").between(
            MIN_FUZZY_SERIAL_LENGTH, max_serial_length + 1
        )
    )
    return eligible_df.withColumn(
        FUZZY_SERIAL_TAG, F.expr(f"explode(array_distinct({variants_expr}))")
    )


def _build_blocking_keys(
    df: DataFrame, tag_combinations: Sequence[tuple[str, ...]]
) -> DataFrame:
    """Replace the tag columns with one blocking key row (`strength`, `clue`) per combination that has no nulls."""

    def blocking_key_expr(tags: tuple[str, ...]) -> str:
        values = " || '|' || ".join(f"string({tag})" for tag in tags)
        return f"struct({_COMBINATIONS.index(tags)} AS strength, {values} AS clue)"

    keyed_df = df.selectExpr(
        "*", f"inline(array({', '.join(map(blocking_key_expr, tag_combinations))}))"
    )
    return keyed_df.filter("clue IS NOT NULL").drop(
        *TAG_TO_REGISTRY_COLUMN, FUZZY_SERIAL_TAG
    )
