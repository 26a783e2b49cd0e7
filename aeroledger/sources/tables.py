"""Batch and streaming readers for Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aeroledger import schemas
from aeroledger.storage import Location


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def table_paths(data_dir: str, *names: str) -> list[str]:
    """Return the paths of the named tables in `data_dir`, in the order given."""
    return [table_path(data_dir, name) for name in names]


def is_table(path: str) -> bool:
    """Return whether a source path refers to a Parquet table rather than raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from `data_dir`."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables from `data_dir`, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def scan_parquet_parts(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an incrementally written table, or return an empty DataFrame with `schema` if it does not exist yet."""
    return spark.read.schema(schema).parquet(
        *([path] if Location(spark, path).exists() else [])
    )


def scan_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read decoded positions, either unpartitioned or partitioned by `export_date`."""
    return spark.read.schema(schemas.POSITIONS).parquet(path)


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at `path`, oldest first. By default, a micro-batch includes all available files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = Location(spark, path)
    # The file source requires a directory or a glob, so a single file is passed as a glob that matches only that file.
    return reader.parquet(
        f"{source.parent.uri}/{{{source.name}}}" if source.is_file() else path
    )
