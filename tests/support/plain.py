"""Pure Python reference implementations of the library's helpers, used to compute expected results."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import date

INVALID_JSON = object()

TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def parse_json(text: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def as_list(value) -> list:
    return value if isinstance(value, list) else [value]


def parse_stored_records(files: list[dict]) -> list[tuple[str, int, dict]]:
    """Parse JSON files into (path, position, record) tuples, ordered by path and position."""
    return [
        (file["file_path"], position, record)
        for file in sorted(files, key=lambda file: file["file_path"])
        if file["file_path"].endswith(".json")
        for position, record in enumerate(as_list(parse_json(file["content"])))
        if isinstance(record, dict)
    ]


def get_tags(record) -> dict:
    tags = record.get("tags") if isinstance(record, dict) else None
    return tags if isinstance(tags, dict) else {}


def get_string(record: dict, key: str) -> str | None:
    return record[key] if isinstance(record.get(key), str) else None


def get_nested_field(struct: dict | None, path: str):
    for name in path.split("."):
        struct = (struct or {}).get(name)
    return struct


def grouped(items: Iterable, key: Callable[..., Hashable]) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def normalize_registration(text: str | None) -> str:
    return "".join((text or "").upper().replace("-", "").split())


def parse_iso_date(text) -> date | None:
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except (TypeError, ValueError):
        return None


def components(cliques: Iterable[Iterable[Hashable]]) -> dict[Hashable, set]:
    """Map each node to its connected component in the graph formed by the cliques."""
    component_by_node = {}
    for clique in cliques:
        merged = set().union(*(component_by_node.get(node, {node}) for node in clique))
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def get_text_under_heading(body: str, heading: str) -> str:
    rest_of_line, _, following_text = body.partition(heading)[2].partition("\n")
    return "" if rest_of_line.strip() else following_text.lstrip()


def has_balanced_brackets(text: str) -> bool:
    delimiters = re.sub(r'[^][{}"]', "", re.sub(r'"(\\.|[^"\\])*"', "", text))
    for _ in range(len(delimiters)):
        delimiters = delimiters.replace("[]", "").replace("{}", "")
    return not delimiters


def find_payload(body: str) -> tuple[str, str]:
    section = get_text_under_heading(body, "### Submission JSON")
    first_line, *lines = section.split("\n")
    fence_indices = [
        index for index, line in enumerate(lines) if line.lstrip().startswith("```")
    ]
    if first_line.strip() in ("```", "```json") and fence_indices:
        return "fenced", "\n".join(lines[: fence_indices[0]])
    end_offsets = [
        match.start() + 1 for match in re.finditer(r"[]}]\s*(\n###|\Z)", section)
    ]
    if (
        section.startswith(("[", "{"))
        and end_offsets
        and has_balanced_brackets(section[: end_offsets[-1]])
    ):
        return "raw", section[: end_offsets[-1]]
    spans = [
        span
        for span in re.findall(r"[{\[][^]}]*[]}]", body)
        if span[0] + span[-1] in ("[]", "{}")
    ]
    return ("span", spans[0]) if spans else ("none", "")
