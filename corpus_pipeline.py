"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All but the last preserve the input columns, including extra ones, and
empty input produces empty output. See each operator for how it handles null and duplicate ids.
"""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.llm.bpe import load_tokenizer
from aeroledger.llm.columns import column
from aeroledger.llm.exact_dedup import drop_exact_duplicates
from aeroledger.llm.jaccard_join import drop_near_duplicates
from aeroledger.llm.language_id import identify_languages, train_language_model
from aeroledger.llm.packing import split_into_pieces, pack_pieces
from aeroledger.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
from aeroledger.llm.substring_dedup import remove_repeated_passages
from aeroledger.sources.tables import table_path
from aeroledger.workspace import new_output_path

MIN_LANGUAGE_SCORE = 0.4
SHINGLE_WORDS, MIN_SIMILARITY = 5, 0.8
PASSAGE_WORDS = 50


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below MIN_LANGUAGE_SCORE for every language.

    The model is trained on the input's `lang` labels, so texts in a script that no labelled document uses are dropped.
    If that column is missing or no document is labelled, every text containing a letter is kept.
    """
    model = train_language_model(docs) if "lang" in docs.columns else None
    if model is None or not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(_pack_passthrough_columns(docs), model)
    return _unpack_passthrough_columns(
        predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE), docs.columns
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by shingle Jaccard similarity and keep the document with the smallest id per cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MIN_SIMILARITY)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage of PASSAGE_WORDS words that occurs more than once.

    Documents with all their words removed are dropped, and `n_chars` is recomputed for those with some removed.
    """
    deduped = remove_repeated_passages(
        _pack_passthrough_columns(docs), PASSAGE_WORDS
    ).filter("n_removed = 0 OR n_removed < n_words")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, length).otherwise(
            F.col("others.n_chars")
        )
        deduped = deduped.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _unpack_passthrough_columns(deduped, docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ids, sequence and offset within it.

    A null or empty text produces a single piece containing only the end-of-document token.
    """
    pieces = split_into_pieces(
        docs, load_tokenizer(spark), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each result under `output_dir` (a new folder by default)."""
    output_dir = output_dir or new_output_path(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def get_dropped_documents(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Return the `doc_id` of each row dropped by the run in `output_dir`, and the `stage` that dropped it."""
    names = [name for name, _ in STAGES[:-1]]
    paths = [
        table_path(sf_dir, "documents"),
        *(f"{output_dir}/{name}" for name in names),
    ]
    ids = pairwise(spark.read.parquet(path).select("doc_id") for path in paths)
    dropped = (
        before.exceptAll(after).withColumn("stage", F.lit(name))
        for name, (before, after) in zip(names, ids)
    )
    return reduce(DataFrame.union, dropped)


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a struct of all columns except `text`, so operator output cannot overwrite them."""
    passthrough = F.struct(*(column(name) for name in docs.columns if name != "text"))
    return docs.select("doc_id", "text", passthrough.alias("others"))


def _unpack_passthrough_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(
        *(
            "text" if name == "text" else F.col("others")[name].alias(name)
            for name in columns
        )
    )
