"""Render the fleet reports as one Markdown page per airline."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Table definitions, mapping each column heading to the SQL expression for its value.
TYPE_COLUMNS = {"Type": "type_label", "Aircraft": "aircraft"}
LAYOUT_COLUMNS = {
    "Type": "type_label",
    "Cabin": "layout",
    "Seats": "seats",
    "Aircraft": "aircraft",
    "High-speed wifi": "high_speed || ' (' || high_speed_pct || '%)'",
}


def render_page_blocks(
    types: DataFrame, layouts: DataFrame, wifi: DataFrame
) -> DataFrame:
    """Render each airline's page as `content` blocks, to be concatenated in `section` and `report_pos` order."""
    summary_template = (
        "# Fleet of %s\n\n%d aircraft, %d%% with wifi and %d%% with high-speed wifi.\n"
    )
    summary = F.format_string(
        summary_template, "airline", "total", "any_wifi_pct", "high_speed_pct"
    )
    section_headers = F.array(
        summary,
        F.lit(_render_table_header("Types", TYPE_COLUMNS)),
        F.lit(_render_table_header("Cabins", LAYOUT_COLUMNS)),
    )
    header_blocks = wifi.filter("NOT combined").select(
        "airline", F.posexplode(section_headers).alias("section", "content")
    )
    blocks = [
        header_blocks.selectExpr("airline", "section", "0 AS report_pos", "content"),
        _render_table_rows(types, 1, TYPE_COLUMNS),
        _render_table_rows(layouts, 2, LAYOUT_COLUMNS),
    ]
    return reduce(DataFrame.union, blocks)


def _render_table_header(title: str, columns: dict[str, str]) -> str:
    return f"\n## {title}\n\n| {' | '.join(columns)} |\n{'|---' * len(columns)}|\n"


def _render_table_rows(
    report: DataFrame, section: int, columns: dict[str, str]
) -> DataFrame:
    cells = F.array(*(F.expr(f"string({value})") for value in columns.values()))
    escaped = F.transform(
        cells,
        lambda cell: F.regexp_replace(
            F.translate(cell, "\r\n", "  "), r"[|\\]", r"\\$0"
        ),
    )
    line = F.format_string("| %s |\n", F.array_join(escaped, " | "))
    return report.select("airline", F.lit(section), "report_pos", line)
