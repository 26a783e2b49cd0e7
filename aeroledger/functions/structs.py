"""Build deeply nested structs from a subset of their fields."""

from collections.abc import Mapping

from pyspark.sql.types import StructType


def build_nested_struct(
    schema: StructType, overrides: Mapping[str, str], base: str | None = None
) -> str:
    """Return SQL for a struct of type `schema`, with `overrides` mapping dotted field paths to SQL expressions.

    All other fields are copied from the struct `base`, or default to null. Unlike `Column.withField`, this also sets
    a field whose parent struct is null.
    """
    field_exprs = []
    for field in schema:
        prefix = f"{field.name}."
        nested_overrides = {
            path.removeprefix(prefix): value
            for path, value in overrides.items()
            if path.startswith(prefix)
        }
        base_field = base and f"{base}.{field.name}"
        if nested_overrides:
            value = build_nested_struct(field.dataType, nested_overrides, base_field)
        else:
            value = (
                overrides.get(field.name)
                or base_field
                or f"CAST(NULL AS {field.dataType.simpleString()})"
            )
        field_exprs.append(f"'{field.name}', {value}")
    return f"named_struct({', '.join(field_exprs)})"
