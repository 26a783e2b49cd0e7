"""Parse contribution forms: Markdown text with a JSON payload and an optional contributor name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.functions.evaluation import once
from aeroledger.functions.json_values import with_json_records
from aeroledger.functions.text import (
    WHITESPACE_PATTERN,
    ColumnOrName,
    empty_to_null,
    trim,
)
from aeroledger.operators.partitioning import repartition_small_scan

# The form's section headings, and the placeholder it inserts for an empty field.
PAYLOAD_HEADING = "### Submission JSON"
NAME_HEADING = "### Contributor Name"
NO_ANSWER = "_No response_"

_INDENT_PATTERN = rf"[{WHITESPACE_PATTERN}&&[^\n]]*+"
_LINE_BREAK_PATTERN = rf"{_INDENT_PATTERN}\n{WHITESPACE_PATTERN}*+"
_FENCED_PAYLOAD_PATTERN = rf"(?s){PAYLOAD_HEADING}{_LINE_BREAK_PATTERN}```(?:json)?{_INDENT_PATTERN}(\n.*?)(?<=\n){_INDENT_PATTERN}```"
_RAW_PAYLOAD_PATTERN = rf"(?s){PAYLOAD_HEADING}{_LINE_BREAK_PATTERN}([\[{{].*[\]}}]){WHITESPACE_PATTERN}*+(?:(?<=\n)###|\z)"
_BRACKET_SPAN_PATTERN = r"[\[{][^\]}]*+[\]}]?"
_CONTRIBUTOR_NAME_PATTERN = rf"{NAME_HEADING}{_LINE_BREAK_PATTERN}([^\n]+)"

_NON_STRUCTURAL_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|\\.?|[^\[\]{}"\\]++'
_BRACKET_PAIRS = ("[]", "{}")


def extract_form_fields(forms_df: DataFrame, bare_json: bool = False) -> DataFrame:
    """Replace `issue_body` with the extracted `payload`, the extraction `method` and the `contributor_name`.

    Methods are tried in order: 'fenced' for a code fence under the heading, 'raw' for text with balanced brackets
    under it, and 'span' for the first flat bracket pair anywhere in the body. The fallback is 'none'. With
    `bare_json`, the whole body is treated as the payload and the method is 'bare'.
    """
    if bare_json:
        extracted = _found("bare", F.col("issue_body"))
        contributor_name = F.expr("string(NULL)")
    else:
        fenced, raw = (
            F.regexp_extract("issue_body", pattern, 1)
            for pattern in (_FENCED_PAYLOAD_PATTERN, _RAW_PAYLOAD_PATTERN)
        )
        spans = F.filter(
            F.regexp_extract_all("issue_body", F.lit(_BRACKET_SPAN_PATTERN), 0),
            _has_matching_brackets,
        )
        extracted = F.coalesce(
            once(fenced, lambda text: F.when(text != "", _found("fenced", text))),
            once(
                raw,
                lambda text: F.when(
                    (text != "") & _is_balanced(text), _found("raw", text)
                ),
            ),
            once(
                F.get(spans, 0),
                lambda text: F.when(text.isNotNull(), _found("span", text)),
            ),
            _found("none", F.lit("")),
        )
        raw_name = trim(F.regexp_extract("issue_body", _CONTRIBUTOR_NAME_PATTERN, 1))
        contributor_name = once(
            raw_name, lambda text: F.when(~text.isin("", NO_ANSWER), text)
        )
    fields_df = forms_df.select(
        "*", F.inline(F.array(extracted)), contributor_name.alias("contributor_name")
    )
    return fields_df.withColumn("payload", empty_to_null("payload")).drop("issue_body")


def parse_forms(forms_df: DataFrame, bare_json: bool = False) -> DataFrame:
    """Parse forms into `has_payload`, `contributor_name` and `records`. Malformed JSON is kept in `broken_payload`."""
    parsed_df = with_json_records(
        extract_form_fields(repartition_small_scan(forms_df), bare_json),
        "records",
        "payload",
    )
    status_cols = {
        "has_payload": F.isnotnull("payload"),
        "broken_payload": F.when(F.isnull("records"), F.col("payload")),
    }
    return parsed_df.withColumns(status_cols).drop("method", "payload")


def explode_form_records(parsed_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Explode forms into one row per `record`, with its zero-based `record_index` and any `extra_exprs`."""
    return parsed_df.selectExpr(
        "issue_number",
        *extra_exprs,
        "posexplode(ifnull(records, array())) AS (record_index, record)",
    )


def _found(method: str, text: ColumnOrName) -> Column:
    return F.struct(F.lit(method).alias("method"), trim(text).alias("payload"))


def _has_matching_brackets(span: Column) -> Column:
    return F.concat(F.substring(span, 1, 1), F.substring(span, -1, 1)).isin(
        *_BRACKET_PAIRS
    )


def _is_balanced(text: Column) -> Column:
    """Check whether the brackets in `text` are balanced, ignoring those inside string literals."""

    def update_stack(stack: Column, char: Column) -> Column:
        closes_top = F.concat(F.substring(stack, 1, 1), char).isin(*_BRACKET_PAIRS)
        return F.when(closes_top, F.substr(stack, F.lit(2))).otherwise(
            F.concat(char, stack)
        )

    return (
        F.aggregate(
            F.split(F.regexp_replace(text, _NON_STRUCTURAL_PATTERN, ""), ""),
            F.lit(""),
            update_stack,
        )
        == ""
    )
