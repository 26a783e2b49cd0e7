"""Run the reference SQL for the corpus queries in DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from aeroledger.plain_sql import load_sql
from tests.support.data import DataSet


def run_sql(data: DataSet, name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.register(table, pq.read_table(data.path(table)))
        return pa.table(connection.sql(load_sql(f"llm/{name}")))
