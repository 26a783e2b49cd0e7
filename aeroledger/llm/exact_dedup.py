"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries and represented by its recipe, the ordered list of its chunk ids. Chunk
ids are truncated hashes that are checked for collisions: chunks are deduplicated by content, and if two distinct chunks
share an id, all chunks are rehashed with a new salt. Equal recipes therefore guarantee equal texts.

Only the collision check shuffles text, once, in size-bounded chunks and after map-side deduplication. The same pass
writes the recipes. Documents are then grouped by recipe, which is about 1% of the size of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.llm.columns import (
    WHITESPACE,
    document_key,
    select_documents_by_key,
    text_or_empty,
)
from aeroledger.operators.joins import join_aggregates
from aeroledger.workspace import materialize

MIN_CHUNK_BYTES, MAX_CHUNK_BYTES = 1024, 8192
# With the default id length, even a second salt is almost never needed.
MAX_SALTS = 20

# A chunk boundary falls before four consecutive bytes whose values modulo 4 are 0, 1, 2 and 3.
_CHUNK_BOUNDARY_PATTERN = "".join(
    "[" + "".join(rf"\x{byte:02x}" for byte in range(remainder, 256, 4)) + "]"
    for remainder in range(4)
)
_CHUNK_PATTERN = rf"(?s).{{{MIN_CHUNK_BYTES},{MAX_CHUNK_BYTES}}}?(?={_CHUNK_BOUNDARY_PATTERN})|.{{1,{MAX_CHUNK_BYTES}}}"


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing whitespace."""
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text


def content_defined_chunks(text: Column) -> Column:
    """Split a text's UTF-8 bytes into chunks, with one Latin-1 character per byte. Empty text yields no chunks."""
    return F.regexp_extract_all(
        F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(_CHUNK_PATTERN), 0
    )


def chunk_id(chunk: Column, salt: int, id_bytes: int) -> Column:
    """Return the chunk's salted SHA-256 hash, truncated to `id_bytes` bytes."""
    return F.unhex(
        F.substring(F.sha2(F.concat(F.lit(f"{salt}:"), chunk), 256), 1, 2 * id_bytes)
    )


def build_collision_free_recipes(texts_df: DataFrame, id_bytes: int) -> DataFrame:
    """Materialize `texts_df` with a `recipe` column in place of `text` and a unique id column, `row`.

    The recipes use the first salt that produces no chunk id collisions.
    """
    for salt in range(MAX_SALTS):
        materialized_df = materialize(
            _build_recipes_and_collisions(texts_df, salt, id_bytes)
        )
        if not materialized_df.filter(F.isnull("document")).count():
            return materialized_df.select("document.*", "row")
    raise ValueError(
        f"identifiers of {id_bytes} bytes are too short for so many chunks"
    )


def find_exact_duplicates(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    id_bytes: int = 16,
) -> DataFrame:
    """Return one row per row of `docs_df`, with `id_col`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are duplicates if they are identical after removing whitespace, and `text_sha256` is the hash of that
    normalized text. Null, empty and blank texts therefore form one group. Exactly one row per group is kept: the one
    whose original text has the most characters, with ties broken by smallest id (nulls last). Identical rows each count
    towards the group size, and at most one of them is kept.
    """
    return _verdicts(docs_df, id_col, text_col, id_bytes).select(
        F.col("key.id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    id_bytes: int = 16,
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, unchanged."""
    return select_documents_by_key(
        docs_df,
        _verdicts(docs_df, id_col, text_col, id_bytes).filter("kept"),
        id_col,
        text_col,
    )


def _build_recipes_and_collisions(
    texts_df: DataFrame, salt: int, id_bytes: int
) -> DataFrame:
    """Return one `document` per input row, plus a null `document` for each chunk id collision.

    Documents pass through the same two aggregations as the chunks, so no text is chunked twice or materialized. Identical
    documents are counted per task, which bounds the count and, unlike assigning row ids, is deterministic on task retry.
    """
    chunked_df = texts_df.withColumn(
        "chunks", content_defined_chunks(F.col("text"))
    ).withColumn(
        "recipe", F.transform("chunks", lambda chunk: chunk_id(chunk, salt, id_bytes))
    )
    document = F.struct(
        *(name for name in texts_df.columns if name != "text"), "recipe"
    )
    # Append a null sentinel after each text's last chunk to represent the document itself.
    entry = F.inline_outer(F.expr("array_append(arrays_zip(recipe, chunks), NULL)"))
    exploded_df = chunked_df.withColumn("document", document).select("document", entry)
    entries_df = exploded_df.selectExpr(
        "IF(chunks IS NULL, document, NULL) AS document",
        "IF(chunks IS NULL, spark_partition_id(), NULL) AS task",
        "recipe AS chunk_id",
        "chunks AS chunk",
    )
    distinct_df = entries_df.groupBy(*entries_df.columns).agg(
        F.count("document").alias("repeats")
    )
    return (
        distinct_df.groupBy("document", "task", "repeats", "chunk_id")
        .count()
        .filter("document IS NOT NULL OR count > 1")
        .select("document", F.explode_outer(F.expr("array_repeat(true, int(repeats))")))
        .select("document", F.monotonically_increasing_id().alias("row"))
    )


def _verdicts(
    docs_df: DataFrame, id_col: str, text_col: str, id_bytes: int
) -> DataFrame:
    texts_df = docs_df.select(
        document_key(id_col, text_col).alias("key"),
        F.length(text_or_empty(text_col)).alias("characters"),
        remove_whitespace(text_or_empty(text_col)).alias("text"),
    )
    recipes_df = build_collision_free_recipes(
        texts_df.withColumn("text_sha256", F.sha2("text", 256)), id_bytes
    )
    sort_key = F.expr(
        "struct(-characters AS shortness, key.id IS NULL AS nameless, key, row)"
    )
    groups_df = recipes_df.groupBy("recipe").agg(
        F.count("*").alias("group_size"), F.min(sort_key).alias("keeper")
    )
    return join_aggregates(recipes_df, groups_df, ["recipe"]).selectExpr(
        "key",
        "keeper.key.id AS keep_id",
        "group_size",
        "row = keeper.row AS kept",
        "text_sha256",
    )
