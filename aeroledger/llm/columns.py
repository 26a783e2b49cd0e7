"""Column expressions and joins that are safe to use on DataFrames with arbitrary column names."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Word delimiters. Java's `\s` matches exactly these characters.
WHITESPACE = " \t\n\v\f\r"


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def long_array(values: Iterable[int]) -> Column:
    """Build a literal array of longs in a single JVM call."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key from the id and 128 bits of the text's SHA-256, since ids may be null or duplicated."""
    digest = F.unhex(F.substring(F.sha2(text_or_empty(text_col), 256), 1, 32))
    return F.struct(column(id_col).alias("id"), digest.alias("version"))


def left_join_results(
    df: DataFrame, join_key: Column, results_df: DataFrame
) -> DataFrame:
    """Left join `results_df` on its `key` column matching `join_key`, adding its other columns (null if unmatched).

    Also joining on a hash of the key makes both sides read directly from a shuffle, so Spark can split skewed keys.
    """
    left_key, right_key, result_col = (
        unique_column_name(df, base_name)
        for base_name in ("own_key", "their_key", "found")
    )
    value_cols = [name for name in results_df.columns if name != "key"]
    right_df = results_df.select(
        F.col("key").alias(right_key),
        F.struct(*map(column, value_cols)).alias(result_col),
    )
    join_condition = (F.col(left_key) == F.col(right_key)) & (
        F.xxhash64(left_key) == F.xxhash64(right_key)
    )
    joined_df = df.withColumn(left_key, join_key).join(right_df, join_condition, "left")
    return joined_df.withColumns(
        {name: F.col(result_col)[name] for name in value_cols}
    ).drop(left_key, right_key, result_col)


def select_documents_by_key(
    docs_df: DataFrame, keys_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one row of `docs_df` per document key in the `key` column of `keys_df`. The text is shuffled once.

    Rows with the same id and text are deduplicated, using a hash of the other columns as the tiebreaker.
    """
    key_col = unique_column_name(docs_df, "key")
    row_num_col = unique_column_name(docs_df, "place")
    tiebreaker = F.to_json(
        F.struct(*(column(name) for name in docs_df.columns if name != text_col))
    )
    return (
        docs_df.withColumn(key_col, document_key(id_col, text_col))
        .withColumn(
            row_num_col,
            F.row_number().over(
                Window.partitionBy(key_col).orderBy(F.xxhash64(tiebreaker))
            ),
        )
        .filter(F.col(row_num_col) == 1)
        .join(keys_df.select(F.col("key").alias(key_col)), key_col, "left_semi")
        .drop(key_col, row_num_col)
    )
