"""Build the release table of all stored submissions, ordered by creation time, without validation or deduplication."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.community.store import text_member
from aeroledger.community.tags import tag_count
from aeroledger.functions.json_values import NULL, to_cell_text, json_text, string_value
from aeroledger.functions.times import parse_zoned_time, utc_date
from aeroledger.operators.numbering import with_global_row_number

# Release column order: FIRST_COLUMNS, then all other keys alphabetically, then LAST_COLUMN.
FIRST_COLUMNS = (
    "creation_timestamp",
    "transponder_code_hex",
    "registration_number",
    "airframe_id",
    "contributor_name",
)
LAST_COLUMN = "contributor_uuid"
STANDARD_EXTRA_KEYS = ("end_date", "start_date", "tags")


def order_submissions(records_df: DataFrame) -> DataFrame:
    """Sort records by creation timestamp (as a string, nulls last), then by file order, and add `release_pos`."""
    timestamped_df = records_df.withColumn(
        "created", to_cell_text(F.col("record")["creation_timestamp"])
    )
    sort_cols = [F.asc_nulls_last("created"), "file_path", "record_index"]
    return with_global_row_number(timestamped_df, "release_pos", sort_cols).drop(
        "created"
    )


def get_first_creation_day(records_df: DataFrame) -> date | None:
    """Return the UTC date of the earliest creation timestamp that has an explicit offset."""
    return records_df.select(
        utc_date(F.min(parse_zoned_time(text_member("creation_timestamp"))))
    ).first()[0]


def collect_extra_keys(records_df: DataFrame) -> list[str]:
    """Return the sorted record keys that have no fixed column. Safe to collect, as they only form the header row."""
    keys_df = records_df.selectExpr("explode(map_keys(record)) AS key").filter(
        ~F.col("key").isin(*FIRST_COLUMNS, LAST_COLUMN)
    )
    return sorted(row.key for row in keys_df.distinct().collect())


def community_release(ordered_df: DataFrame, extra_keys: Sequence[str]) -> DataFrame:
    """Build the release table, with a column per key from `collect_extra_keys`. Non-string values are JSON-encoded."""
    column_names = [*FIRST_COLUMNS, *(extra_keys or ["tags"]), LAST_COLUMN]
    return (
        _with_cells(ordered_df, column_names)
        .selectExpr(*(f"cells[{index}]" for index in range(len(column_names))))
        .toDF(*column_names)
    )


def build_release_records(ordered_df: DataFrame) -> DataFrame:
    """Return the standard release columns, with each record's position in its file and in the release."""
    column_names = [*FIRST_COLUMNS, *STANDARD_EXTRA_KEYS, LAST_COLUMN]
    cells_df = _with_cells(ordered_df, column_names).withColumn(
        "tag_count", tag_count(F.col("record"))
    )
    cell_exprs = (
        f"cells[{index}] AS {name}" for index, name in enumerate(column_names)
    )
    return cells_df.selectExpr(
        "file_path", "record_index", "release_pos", *cell_exprs, "tag_count"
    )


def _with_cells(records_df: DataFrame, keys: list[str]) -> DataFrame:
    def format_cell(key: Column) -> Column:
        value = F.col("record")[key]
        # Consumers parse the `tags` column as JSON, so encode it even when the value is a string.
        return F.when(
            value != NULL,
            F.ifnull(F.when(key != "tags", string_value(value)), json_text(value)),
        )

    return records_df.withColumn("cells", F.transform(F.lit(keys), format_cell))
