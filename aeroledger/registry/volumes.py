"""Parse the lines of raw registry ZIPs into flat records joined to their model and engine."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.functions.evaluation import pushdown_barrier
from aeroledger.functions.text import trim
from aeroledger.operators.joins import join_aggregates
from aeroledger.registry.records import (
    LEADING_COLUMNS,
    normalize_blanks,
    with_airframe_id,
)
from aeroledger.sources.registry import ZipMember, explode_block_lines


@dataclass(frozen=True)
class VolumeLayout:
    """The members of a registry's ZIP files, and the fallback encoding for lines that are not valid UTF-8.

    The master must have `model_code` and `engine_code`, which are foreign keys to the other two members.
    """

    master: ZipMember
    models: ZipMember
    engines: ZipMember
    other_encoding: str = "ISO-8859-1"

    @property
    def members(self) -> tuple[ZipMember, ...]:
        """The master, models and engines members."""
        return self.master, self.models, self.engines


def _identity_mapping(*columns: str) -> dict[str, str]:
    return dict(zip(columns, columns))


DEFAULT_LAYOUT = VolumeLayout(
    ZipMember(
        "MASTER.txt",
        _identity_mapping(
            "registration_number",
            "serial_number",
            "model_code",
            "engine_code",
            "manufacturing_year",
            "registrant_name",
            "registrant_county",
            "status",
            "transponder_code_hex",
        ),
    ),
    ZipMember(
        "MODELS.txt",
        _identity_mapping("code", "manufacturer", "model", "type"),
        required=False,
    ),
    ZipMember(
        "ENGINES.txt",
        _identity_mapping("code", "manufacturer", "model", "type"),
        required=False,
    ),
)

_CELL_COUNT_MATCHES_HEADER = "size(cells) = header_cells"


def find_rejected_lines(
    blocks: DataFrame, layout: VolumeLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the rows to quarantine: unusable ZIPs, and lines whose cell count does not match their header."""
    rejected = _split_into_cells(blocks, layout).filter(
        f"reason IS NOT NULL OR NOT {_CELL_COUNT_MATCHES_HEADER}"
    )
    reason_expr = "ifnull(reason, 'cell_count') AS reason"
    return rejected.selectExpr(
        "file_name", "download_date", reason_expr, "member", "line_no", "line"
    )


def parse_member_records(
    blocks: DataFrame, member: ZipMember, layout: VolumeLayout
) -> DataFrame:
    """Parse a member's lines into trimmed columns, keeping the last valid line per ZIP and non-empty key.

    Columns are resolved by name from each ZIP's own header, so column order and extra columns do not matter.
    """
    positions = F.array(
        *(
            F.array_position("header", source_name).cast("int")
            for source_name in member.columns
        )
    )
    columns = (
        F.get("cells", index).alias(name)
        for index, name in enumerate(member.columns.values())
    )
    return (
        _split_into_cells(
            blocks.filter(F.col("member") == member.name).withColumn(
                "places", positions
            ),
            layout,
        )
        .filter(_CELL_COUNT_MATCHES_HEADER)
        .withColumn(
            "cells",
            F.transform(
                "places", lambda position: trim(F.element_at("cells", position))
            ),
        )
        .groupBy("file_name", "download_date", F.get("cells", 0).alias("key"))
        .agg(F.max_by("cells", "line_no").alias("cells"))
        .filter("cells[0] != ''")
        .select("file_name", "download_date", *columns)
    )


def resolve_registry_refs(
    blocks: DataFrame, layout: VolumeLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Join master records to their model and engine, returning one flat record per ZIP and registration.

    A blank or unknown model or engine code leaves the corresponding columns empty.
    """
    records = parse_member_records(blocks, layout.master, layout)
    for member, join_key, prefix in (
        (layout.models, "model_code", "aircraft"),
        (layout.engines, "engine_code", "engine"),
    ):
        lookup_key, *attributes = member.columns.values()
        lookup = parse_member_records(blocks, member, layout).selectExpr(
            "file_name",
            f"{lookup_key} AS {join_key}",
            *(f"{name} AS {prefix}_{name}" for name in attributes),
        )
        records = join_aggregates(records, lookup, ["file_name", join_key]).drop(
            join_key
        )

    leading_columns = ("file_name", *LEADING_COLUMNS)
    trailing_columns = [name for name in records.columns if name not in leading_columns]
    # Match the column order of a flattened snapshot: top-level fields come before nested ones.
    trailing_columns.sort(
        key=lambda name: name.startswith(("registrant_", "aircraft_", "engine_"))
    )
    return normalize_blanks(
        with_airframe_id(records).selectExpr(*leading_columns, *trailing_columns)
    )


def _split_into_cells(blocks: DataFrame, layout: VolumeLayout) -> DataFrame:
    lines = explode_block_lines(
        blocks.withColumn("header_cells", F.size("header")), layout.other_encoding
    )
    return lines.withColumn("cells", pushdown_barrier(F.split("line", ",")))
