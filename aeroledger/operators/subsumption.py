"""Detect records that are subsumed by a more complete record with the same key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.functions.text import quoted

MAX_ATTRIBUTES = 16


def flag_subsumed(
    df: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Add a `subsumed` flag: true if another record with the same keys matches all of this one's non-empty attributes.

    Records must be distinct, with non-null keys and string attributes that use '' for missing values.

    This avoids pairwise comparison. A record's *shape* is the bitmask of its non-empty attributes, and a key has
    at most 2 ** len(attributes) shapes regardless of its record count. Each record is projected onto the subset
    shapes that occur for its key, and a record is subsumed if and only if it equals one of these projections.

    If only the highest-weight unsubsumed record is needed, set `weight` to a column of positive weights. Records of a
    key's most complete shape are never subsumed, so shapes whose records all weigh less than one of those stay unflagged.
    """
    if len(attributes) > MAX_ATTRIBUTES:
        raise ValueError(
            f"at most {MAX_ATTRIBUTES} attributes can be compared, not {len(attributes)}"
        )
    attribute_bits = {quoted(name): 1 << index for index, name in enumerate(attributes)}
    key_cols = [quoted(name) for name in keys]
    passthrough_cols = [
        quoted(name) for name in df.columns if name not in (*keys, *attributes)
    ]

    shape_expr = " + ".join(
        f"IF({name} = '', 0, {bit})" for name, bit in attribute_bits.items()
    )
    with_shape_df = df.selectExpr("*", f"{shape_expr} AS shape")
    projections_df = (
        with_shape_df.join(
            _find_subset_shapes(with_shape_df, key_cols, weight),
            [*keys, "shape"],
            "left",
        )
        .selectExpr("*", "explode(ifnull(smaller, array(shape))) AS kept")
        .selectExpr(
            *key_cols,
            *(
                f"IF(kept & {bit} = 0, '', {name}) AS {name}"
                for name, bit in attribute_bits.items()
            ),
            *passthrough_cols,
            "kept = shape AS is_whole",
        )
    )
    passthrough_aggs = (
        F.expr(f"first({name}) FILTER (WHERE is_whole) AS {name}")
        for name in passthrough_cols
    )
    return (
        projections_df.groupBy(*key_cols, *attribute_bits)
        .agg(
            *passthrough_aggs,
            F.expr("bool_or(is_whole) AS is_record"),
            F.expr("NOT bool_and(is_whole) AS subsumed"),
        )
        .filter("is_record")
        .drop("is_record")
    )


def _find_subset_shapes(
    with_shape_df: DataFrame, keys: Sequence[str], weight: str | None
) -> DataFrame:
    """For each key and `shape` that needs projecting, list that shape and its target subset shapes in `smaller`."""
    # Bin weights by power of two to keep the set collected per key small.
    magnitude_expr = f"int(log2({quoted(weight)}))" if weight else "0"
    candidate_shapes_expr = "array_distinct(filter(classes, class -> class.magnitude >= fullest.magnitude).shape)"
    return (
        with_shape_df.groupBy(*keys)
        .agg(
            F.expr(
                f"collect_set(struct(bit_count(shape) AS known, {magnitude_expr} AS magnitude, shape)) AS classes"
            )
        )
        .filter("size(classes) > 1")
        .selectExpr("*", "array_max(classes) AS fullest")
        .selectExpr(
            *keys,
            f"{candidate_shapes_expr} AS rivals",
            "array_distinct(classes.shape) AS shapes",
        )
        .selectExpr("*", "explode_outer(shapes) AS shape")
        .selectExpr(
            *keys,
            "shape",
            "array_union(array(shape), filter(rivals, it -> it & shape = it)) AS smaller",
        )
        .filter("size(smaller) > 1")
    )
