"""Queries that apply each operator to a full table in a data directory: `documents`, `embeddings` or `pages`."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.llm import bpe
from aeroledger.llm.batches import BatchTransform, extend, flatten_lists
from aeroledger.llm.columns import text_or_empty
from aeroledger.llm.exact_dedup import find_exact_duplicates
from aeroledger.llm.jaccard_join import cluster_near_duplicates
from aeroledger.llm.language_id import identify_languages, train_language_model
from aeroledger.llm.line_dedup import remove_boilerplate
from aeroledger.llm.ordered_packing import WindowConfig, number_sequences, pack_in_order
from aeroledger.llm.packing import split_into_pieces, pack_pieces
from aeroledger.llm.sharding import assign_shards
from aeroledger.llm.substring_dedup import remove_repeated_passages
from aeroledger.llm.top_k import quantize, top_k_search
from aeroledger.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from aeroledger.sources.tables import table_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
ORDERED_WINDOW_CONFIG = WindowConfig(capacity=2048, end_id=1, unpadded_powers=True)
URL_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, a hash of its token IDs, and a hash of the decoded text."""
    tokenizer = bpe.load_tokenizer(spark)
    hash_transform = BatchTransform(
        "token_ids", {"n_tokens": "long", "ids_sha256": "string"}, _hash_token_ids
    )
    transforms = (
        bpe.make_encode_transform(tokenizer),
        bpe.make_decode_transform(tokenizer),
        hash_transform,
    )
    decoded = extend(
        _read_texts(spark, data_dir),
        *transforms,
        keep=["doc_id", *hash_transform.fields, "text"]
    )
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by quantised inner product for each vector whose ID is divisible by 50."""
    vectors = _read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k_search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 size-balanced shards and return each one's shard, slot and text checksum."""
    docs = _read_texts(spark, data_dir).withColumn(
        "text_crc32", F.crc32(text_or_empty("text").cast("binary"))
    )
    return assign_shards(docs, shards=24).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources and count the lines removed from each document."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs, min_sites=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a quarter of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_language_model(
        _read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return cluster_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=3, threshold=0.9
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(_read_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a repeated 35-word window, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        _read_texts(spark, data_dir), window_words=35
    )
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty("text"), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using URL_RULES, falling back to models trained on the URLs the rules match."""
    return filter_urls(
        _read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 1,024-token sequences and return the position of each document piece."""
    pieces = split_into_pieces(
        _read_texts(spark, data_dir),
        bpe.load_tokenizer(spark),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def ordered_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus, in order, into 2,048-token sequences and return the position of each document piece."""
    pieces = pack_in_order(
        _read_texts(spark, data_dir),
        bpe.load_tokenizer(spark),
        ORDERED_WINDOW_CONFIG,
        with_token_ids=False,
    )
    return number_sequences(pieces)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "documents").select("doc_id", "text")


def _hash_token_ids(id_lists: pa.Array) -> list[pa.Array]:
    ids, offsets = flatten_lists(id_lists)
    ids = ids.astype("<u4")
    digests = [
        sha256(ids[start:end]).hexdigest() for start, end in zip(offsets, offsets[1:])
    ]
    return [pa.array(offsets[1:] - offsets[:-1]), pa.array(digests, pa.string())]
