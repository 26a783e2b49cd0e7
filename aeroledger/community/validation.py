"""Validate records against the submission schema and assign a verdict to each submission."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.community.forms import explode_form_records
from aeroledger.community.syntax import format_error_detail, locate_json_errors
from aeroledger.community.tags import find_tag_type_conflicts
from aeroledger.functions.evaluation import let, select_nested
from aeroledger.functions.json_schema import JsonSchema

ROOT_PATH = "(root)"

# Verdicts for failed submissions, most severe first.
FAILURE_VERDICTS = ("no_payload", "bad_json", "schema_error", "tag_conflict")

# Format a schema violation (`breach`) for contributors: the affected key or tag, a rule category and a message.
_PATH_SQL = f"""
    CASE
        WHEN size(breach.path) = 0 THEN '{ROOT_PATH}'
        WHEN breach.path[0] = 'tags' THEN array_join(slice(breach.path, 1, 2), '.')
        ELSE breach.path[0]
    END
"""
_RULE_SQL = """
    CASE
        WHEN get(breach.path, 0) = 'tags' AND size(breach.path) > 1 THEN 'tag_value'
        WHEN breach.keyword = 'type' THEN 'type'
        WHEN breach.keyword IN ('required', 'dependentRequired') THEN 'missing_key'
        WHEN breach.member IS NOT NULL THEN IF(get(breach.path, 0) = 'tags', 'tag_name', 'unknown_key')
        WHEN breach.keyword = 'anyOf' AND size(breach.path) = 0 THEN 'no_identifier'
        ELSE 'value'
    END
"""
_DETAIL_SQL = "IF(size(breach.path) = 0, 'the record', array_join(breach.path, '.')) || ' ' || breach.message"


def validate_records(records: DataFrame, schema: JsonSchema) -> DataFrame:
    """Replace each `record` with its schema violations, deduplicated by `path` and `rule`, keeping one `detail` each.

    Validation runs row by row, without a join or a shuffle.
    """
    violation_sql = (
        f"struct({_PATH_SQL} AS path, {_RULE_SQL} AS rule, {_DETAIL_SQL} AS detail)"
    )
    sorted_sql = f"sort_array(transform({schema.record_breaches('record')}, breach -> {violation_sql}))"
    is_first = (
        "at = 0 OR one.path != ordered[at - 1].path OR one.rule != ordered[at - 1].rule"
    )
    deduplicated_sql = let(
        "ordered", sorted_sql, f"filter(ordered, (one, at) -> {is_first})"
    )
    return select_nested(records, "* EXCEPT (record)", f"inline({deduplicated_sql})")


def validate_submissions(submissions: DataFrame, schema: JsonSchema) -> DataFrame:
    """Return the schema violations in submission payloads. Invalid JSON yields a single 'bad_json' violation."""
    records = submissions.filter("has_payload").selectExpr(
        "issue_number",
        "records IS NULL AS unparsable",
        "posexplode(ifnull(records, array(NULL))) AS (record_index, record)",
    )
    violations = validate_records(records, schema)
    return violations.selectExpr(
        "issue_number",
        "record_index",
        "path",
        "IF(unparsable, 'bad_json', rule) AS rule",
    )


def compare_versions(
    stored_records: DataFrame,
    schemas_by_version: Mapping[int, JsonSchema],
    previous_versions: Mapping[int, int | None],
) -> DataFrame:
    """Return one row per `schema_version`, stored record and `path` that has a violation.

    Only the versions that are keys of `previous_versions` are reported. `is_new` is true if the version has a
    predecessor under which the same record and path have no violation. Each record is validated against all schemas
    in a single pass, and only the violations are shuffled.
    """
    stack_args = ", ".join(
        f"{version}, {schema.record_breaches('record')}"
        for version, schema in schemas_by_version.items()
    )
    previous_map_args = ", ".join(
        f"{version}, {version if previous is None else previous}"
        for version, previous in previous_versions.items()
    )
    record_keys = ("file_path", "record_index")
    return (
        select_nested(
            stored_records,
            *record_keys,
            f"stack({len(schemas_by_version)}, {stack_args}) AS (version, breaches)",
        )
        .selectExpr(*record_keys, "version", "explode(breaches) AS breach")
        .groupBy(*record_keys, F.expr(f"{_PATH_SQL} AS path"))
        .agg(
            F.expr(
                f"sort_array(collect_set(struct(version, {_DETAIL_SQL} AS sentence))) AS found"
            )
        )
        .selectExpr("*", "explode(array_distinct(found.version)) AS schema_version")
        .filter(F.col("schema_version").isin(*previous_versions))
        .selectExpr(
            "schema_version",
            *record_keys,
            "path",
            f"NOT array_contains(found.version, map({previous_map_args})[schema_version]) AS is_new",
            "array_join(filter(found, one -> one.version = schema_version).sentence, '; ') AS message",
        )
    )


def find_form_problems(
    submissions: DataFrame, schema: JsonSchema, known_types: DataFrame | None = None
) -> DataFrame:
    """Return one row per validation problem, with its record index, path, rule and resulting `verdict`.

    Tag types are checked only if `known_types` is provided.
    """
    missing_payloads = submissions.filter("NOT has_payload").selectExpr(
        "issue_number",
        f"'{ROOT_PATH}' AS path",
        "'no_payload' AS rule",
        "'no_payload' AS verdict",
    )
    bad_json_values = {
        "record_index": 0,
        "path": ROOT_PATH,
        "rule": "bad_json",
        "verdict": "bad_json",
    }
    json_errors = locate_json_errors(submissions).select(
        "issue_number",
        *(F.lit(value).alias(name) for name, value in bad_json_values.items()),
        format_error_detail().alias("detail"),
    )
    violations = validate_records(explode_form_records(submissions), schema)
    violations = violations.selectExpr(
        "* EXCEPT (detail)", "'schema_error' AS verdict", "detail"
    )
    problems = violations.unionByName(
        json_errors, allowMissingColumns=True
    ).unionByName(missing_payloads, allowMissingColumns=True)
    if known_types is None:
        return problems
    conflicts = find_tag_type_conflicts(
        explode_form_records(submissions), known_types
    ).selectExpr(
        "issue_number",
        "record_index",
        "'tags.' || tag_name AS path",
        "'tag_type' AS rule",
        "'tag_conflict' AS verdict",
        "'in use as ' || expected_type || ', given as ' || actual_type AS detail",
    )
    return problems.unionByName(conflicts)


def triage_submissions(
    submissions: DataFrame, problems: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return each submission's most severe `verdict`, its record count and the number of problems with that verdict."""
    problem_counts = problems.groupBy("issue_number").agg(
        *(
            F.expr(f"count_if(verdict = '{verdict}') AS {verdict}")
            for verdict in FAILURE_VERDICTS
        )
    )
    when_clauses = " ".join(
        f"WHEN {verdict} > 0 THEN struct('{verdict}' AS verdict, {verdict} AS problems)"
        for verdict in FAILURE_VERDICTS
    )
    return (
        submissions.selectExpr(
            "issue_number",
            "bigint(array_size(records)) AS records",
            *passthrough_columns,
        )
        .join(problem_counts, "issue_number", "left")
        .withColumn(
            "gravest",
            F.expr(
                f"CASE {when_clauses} ELSE struct('passed' AS verdict, 0L AS problems) END"
            ),
        )
        .select(
            "issue_number",
            "gravest.verdict",
            "records",
            "gravest.problems",
            *passthrough_columns,
        )
    )
