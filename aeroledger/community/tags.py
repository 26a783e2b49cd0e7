"""Type inference and schema evolution for the free-form tags of submissions.

A tag's type is inferred from its first occurrence, even if that is null or most later occurrences have another type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.functions.json_values import (
    literal_text,
    children,
    json_text,
    json_type,
    members,
    string_value,
)
from aeroledger.operators.joins import join_aggregates
from aeroledger.workspace import materialize


def extract_tags(record: Column) -> Column:
    """Return a record's tags as a map from name to labelled JSON value, or null if it has no `tags` object."""
    return members(record["tags"])


def tag_count(record: Column) -> Column:
    """Return the number of tags in a record, or null if it has no `tags` object."""
    return F.array_size(F.map_keys(extract_tags(record)))


def explode_tags(records: DataFrame) -> DataFrame:
    """Explode each `record` into one row per tag, with `tag_name`, the labelled JSON `value` and `json_type`."""
    tags = records.select(
        "*", F.explode(extract_tags(F.col("record"))).alias("tag_name", "value")
    ).drop("record")
    return tags.withColumn("json_type", json_type(F.col("value")))


def build_tag_rows(stored_records: DataFrame) -> DataFrame:
    """Return one row per tag of each stored record, with its type, text value, entry count and serialized JSON."""
    value = F.col("value")
    text = F.when(
        F.col("json_type").isin("integer", "boolean"), literal_text(value)
    ).otherwise(string_value(value))
    value_columns = {
        "text_value": text,
        "entries": F.array_size(children(value)),
        "json_value": json_text(value),
    }
    return explode_tags(stored_records).withColumns(value_columns).drop("value")


def build_tag_registry(stored_records: DataFrame) -> DataFrame:
    """Return each tag's first-seen type and file, its usage count, and the number of uses with a different type."""
    return (
        explode_tags(stored_records)
        .groupBy("tag_name", "json_type")
        .agg(
            F.expr("min(struct(file_path, record_index)) AS place"),
            F.expr("count(*) AS uses"),
        )
        .groupBy("tag_name")
        .agg(
            F.expr("min(struct(place, json_type, uses)) AS first"),
            F.expr("sum(uses) AS uses"),
        )
        .selectExpr(
            "tag_name",
            "first.json_type",
            "first.place.file_path AS first_file",
            "uses",
            "uses - first.uses AS deviating",
        )
    )


def get_first_seen_types(
    records: DataFrame,
    group_keys: tuple[str, ...] = (),
    order_by: str = "file_path, record_index",
) -> DataFrame:
    """Return the `json_type` of each tag's first occurrence within each group of `group_keys`."""
    return (
        explode_tags(records)
        .groupBy(*group_keys, "tag_name")
        .agg(F.expr(f"min_by(json_type, struct({order_by})) AS json_type"))
    )


def find_tag_type_conflicts(records: DataFrame, known_types: DataFrame) -> DataFrame:
    """Return the tags whose `actual_type` differs from the known `expected_type`. Unknown tags are ignored."""
    actual_types = (
        explode_tags(records)
        .drop("value")
        .withColumnRenamed("json_type", "actual_type")
    )
    expected_types = known_types.selectExpr("tag_name", "json_type AS expected_type")
    passthrough_columns = (name for name in records.columns if name != "record")
    return (
        join_aggregates(actual_types, expected_types, ["tag_name"], "inner")
        .filter("actual_type != expected_type")
        .selectExpr(*passthrough_columns, "tag_name", "expected_type", "actual_type")
    )


def new_tags(observed_types: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the rows of `observed_types` whose tag is not declared in `definitions`."""
    return observed_types.join(definitions, "tag_name", "left_anti")


def compare_definitions(observed_types: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return every declared or observed tag with its `declared_type` and its observed `json_type`."""
    return _select_declared_types(definitions).join(
        observed_types.select("tag_name", "json_type"), "tag_name", "full"
    )


def evolve_tag_definitions(comparison: DataFrame, has_new_tags: bool) -> DataFrame:
    """Return each tag's `next_type` and `change` after rebuilding the definitions from stored records.

    If `has_new_tags` is true, the observed types replace the definitions. Otherwise all definitions stay unchanged.
    """
    next_type = "json_type" if has_new_tags else "declared_type"
    return comparison.selectExpr(
        "tag_name",
        "declared_type",
        f"{next_type} AS next_type",
        _classify_change_sql(next_type),
    )


def proposed_definitions(records: DataFrame, definitions: DataFrame) -> DataFrame:
    """Merge the declared tags with the tags of each submission that introduces an undeclared one.

    The submission's types take precedence over the declared types.
    """
    observed_types = materialize(
        get_first_seen_types(records, ("issue_number",), "record_index")
    )
    issues_with_new_tags = (
        new_tags(observed_types, definitions).select("issue_number").distinct()
    )
    # The definitions come from a single schema document, so they are small enough to collect into one array.
    declared_names = definitions.select(F.collect_list("tag_name")).scalar()
    inherited_tags = issues_with_new_tags.withColumn(
        "declared", declared_names
    ).selectExpr("issue_number", "explode(declared) AS tag_name")
    return (
        observed_types.join(issues_with_new_tags, "issue_number", "left_semi")
        .join(inherited_tags, ["issue_number", "tag_name"], "full")
        .join(_select_declared_types(definitions), "tag_name", "left")
        .selectExpr(
            "issue_number",
            "tag_name",
            "ifnull(json_type, declared_type) AS json_type",
            "declared_type",
        )
        .selectExpr("*", _classify_change_sql("json_type"))
    )


def _select_declared_types(definitions: DataFrame) -> DataFrame:
    return definitions.selectExpr("tag_name", "json_type AS declared_type")


def _classify_change_sql(next_type: str) -> str:
    return f"""
        CASE
            WHEN declared_type IS NULL THEN 'added'
            WHEN {next_type} IS NULL THEN 'dropped'
            WHEN {next_type} != declared_type THEN 'retyped'
            ELSE 'kept'
        END AS change
    """
