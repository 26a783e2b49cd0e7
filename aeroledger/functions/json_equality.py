"""Compare labelled JSON values by value, regardless of formatting. These functions take and return SQL strings.

Numbers are processed as strings of decimal digits, so they are never rounded and can be of any length.
"""

from decimal import Decimal

from aeroledger.functions.evaluation import worklist_loop_sql, let
from aeroledger.functions.json_folding import refold_json
from aeroledger.functions.json_values import elements_sql, members_sql

IS_NUMBER_SQL = "instr('-0123456789', left({0}, 1)) > 0"

# Ten times the remainder must fit in a long.
_MAX_DIVISOR_DIGITS = 17


def is_multiple(value: str, divisor: float) -> str:
    """Check that a number is an integer multiple of `divisor`, e.g. 0.3 of 0.1. Evaluates to null for non-numbers."""
    _, raw_digits, exponent = Decimal(repr(divisor)).as_tuple()
    digits = "".join(map(str, raw_digits)).rstrip("0")
    if len(digits) > _MAX_DIVISOR_DIGITS:
        raise ValueError(f"it has more than {_MAX_DIVISOR_DIGITS} significant digits")
    zero_count = f"number.exponent - ({exponent + len(raw_digits) - len(digits)})"
    # Cap the zero padding: each zero only adds factors of 2 and 5, and the divisor has fewer of those than it has bits.
    dividend = f"split(number.digits || repeat('0', int(least({zero_count}, {int(digits).bit_length()}))), '')"
    remainder = f"aggregate({dividend}, 0L, (rest, digit) -> (10 * rest + int(digit)) % {digits}L)"
    return let(
        "number",
        _parse_number(value),
        f"number.digits = '' OR {zero_count} >= 0 AND {remainder} = 0",
    )


def canonicalize_json(value: str) -> str:
    """Build a canonical string that two values share only when equal. 1 equals 1.0, and key order is ignored.

    Arrays and objects are traversed breadth-first to any depth. Each object is represented by its keys, each array by
    its size, and each scalar by its canonical value.
    """
    parsed_node = f"named_struct('value', own, 'members', {members_sql('own')}, 'elements', {elements_sql('own')})"
    entries = "sort_array(map_entries(node.members))"
    token = f"coalesce('{{' || to_json({entries}.key), '[' || array_size(node.elements), {_canonicalize_scalar('node.value')})"
    children = f"flatten(transform(nodes, node -> coalesce({entries}.value, node.elements, array())))"
    step = let(
        "nodes",
        f"transform(transform(tasks, task -> {refold_json('task')}), own -> {parsed_node})",
        f"named_struct('found', transform(nodes, node -> {token}), 'waiting', {children})",
    )
    tokens = worklist_loop_sql(
        f"array({value})", "array<string>", step, f"length({value})"
    )
    return f"IF(left({value}, 1) IN ('[', '{{'), to_json({tokens}), {_canonicalize_scalar(value)})"


def _canonicalize_scalar(value: str) -> str:
    signed = f"IF(startswith({value}, '-'), '-', '') || number.digits || 'e' || number.exponent"
    return f"coalesce({let('number', _parse_number(value), f"IF(number.digits = '', '0', {signed})")}, {value})"


def _parse_number(value: str) -> str:
    """Parse a number into its significant `digits` and the `exponent` of the last digit.

    Leading and trailing zeros are stripped. Evaluates to null for non-numbers.
    """
    pattern = r"r'(\d+)\.?(\d*)[eE]?([^:]*)'"
    integer_part, fraction, raw_exponent = (
        f"regexp_extract({value}, {pattern}, {group})" for group in (1, 2, 3)
    )
    significand = f"trim(TRAILING '0' FROM {integer_part} || {fraction})"
    exponent = f"double(coalesce(nullif({raw_exponent}, ''), '0')) + length({integer_part}) - length({significand})"
    parsed_number = (
        f"named_struct('digits', btrim({significand}, '0'), 'exponent', {exponent})"
    )
    return f"IF({IS_NUMBER_SQL.format(value)}, {parsed_number}, NULL)"
