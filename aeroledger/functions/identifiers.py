"""Build and normalize aircraft, owner and contributor identifiers so that they match across sources."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeroledger.functions.evaluation import once
from aeroledger.functions.text import (
    NON_ALPHANUMERIC_PATTERN,
    WHITESPACE_PATTERN,
    ColumnOrName,
    is_full_match,
    empty_to_null,
    null_to_empty,
)


def normalize_registration(registration: ColumnOrName) -> Column:
    """Uppercase a registration and remove hyphens and whitespace. Return null if the result is empty."""
    return empty_to_null(
        F.regexp_replace(F.upper(registration), rf"[-{WHITESPACE_PATTERN}]", "")
    )


def airframe_id(
    manufacturer: ColumnOrName, model: ColumnOrName, serial_number: ColumnOrName
) -> Column:
    """Build the MANUFACTURER|MODEL|SERIAL key, which is stable across registration and transponder changes."""
    return F.concat_ws(
        "|",
        *(
            normalize_airframe_id_part(null_to_empty(part))
            for part in (manufacturer, model, serial_number)
        ),
    )


def normalize_airframe_id_part(text: ColumnOrName) -> Column:
    """Uppercase the text and keep only letters, numbers, '_' and '-'."""
    return F.regexp_replace(F.upper(text), r"[^\p{L}\p{N}_-]+", "")


def is_complete_airframe_id(identifier: ColumnOrName) -> Column:
    """Check that an airframe ID has exactly three parts, all non-empty."""
    return is_full_match(identifier, r"[^|]++\|[^|]++\|[^|]++")


def normalize_owner(text: ColumnOrName) -> Column:
    """Uppercase a name or address and keep only alphanumerics. Return null if the result is empty, NAN or NONE."""
    cleaned = F.regexp_replace(F.upper(text), NON_ALPHANUMERIC_PATTERN, "")
    return once(cleaned, lambda key: F.when(~key.isin("", "NAN", "NONE"), key))


def uuid5(namespace: uuid.UUID, name: Column) -> Column:
    """Generate a lowercase, name-based version 5 UUID as defined in RFC 4122."""

    def format_uuid(digest: Column) -> Column:
        variant = F.translate(
            F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4
        )
        uuid_hex = F.overlay(F.overlay(digest, F.lit("5"), 13), variant, 17)
        return F.regexp_replace(
            uuid_hex, r"(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        )

    return once(
        F.sha1(F.concat(F.unhex(F.lit(namespace.hex)), name.cast("binary"))),
        format_uuid,
    )


def short_hash(text: ColumnOrName) -> Column:
    """Return the first eight hex digits of the text's SHA-256, as used in submission file names."""
    return F.substring(F.sha2(text, 256), 1, 8)
