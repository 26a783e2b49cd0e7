"""Reference implementations of the queries, written in DuckDB SQL over the input tables.

They live in the `sql` directory next to each query's code. They favor obvious correctness over scalability, and
the tests compare the Spark results against them.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load PACKAGE/sql/FILE.sql for the name PACKAGE/FILE, recursively expanding each `${name}` as a subquery."""
    package, _, stem = name.partition("/")
    sql = (files(f"aeroledger.{package}") / "sql" / f"{stem}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(r"\$\{([\w/]+)\}", lambda match: f"(\n{load_sql(match[1])})", sql)
