"""Tests that the pipeline removes injected low-quality and duplicate text and leaves clean documents unchanged."""

import random

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    has_extra_columns,
    random_text,
    find_similarity_clusters,
    table,
    remove_repeated_windows,
)
from tests.support.data import to_rows
from tests.support.plain import grouped

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_words string"


def test_each_stage_drops_expected_documents(spark, library_tokenizer, tmp_path):
    rng = random.Random(11)

    def generate_text(n_words: int, alphabet: str = "aeiklmn") -> str:
        return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(n_words))

    texts = {
        doc_id: generate_text(300) if doc_id % 2 else generate_text(300, "oubdgrz")
        for doc_id in range(20)
    }
    passage = generate_text(60)
    prefix = generate_text(100)
    suffix = generate_text(100)
    texts |= {
        20: "12345 !!!",
        21: texts[1].replace(" ", "", 1),
        22: texts[3] + " kamile",
    }
    texts |= {23: f"{prefix} {passage}", 24: f"{passage}\n{suffix}", 25: passage}
    rows = [
        (
            doc_id,
            text,
            "aa" if doc_id % 2 or doc_id > 19 else "bb",
            None,
            len(text),
            "own",
            "own",
        )
        for doc_id, text in texts.items()
    ]
    docs_df = table(
        spark,
        rows
        + [
            (doc_id, text, None, None, None, "own", "own")
            for doc_id, text in EDGE_CASE_ROWS
        ],
        DOCUMENTS_SCHEMA,
    )

    dropped_ids, input_dtypes = [], docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        previous_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        dropped_ids.append(
            {row["doc_id"] for row in to_rows(previous_df)}
            - {row["doc_id"] for row in to_rows(docs_df)}
        )
        assert docs_df.dtypes == input_dtypes
    assert dropped_ids == [{20, 900, 901, 902}, {21}, {22}, {25}]

    output_rows = to_rows(docs_df)
    expected = {doc_id: texts[doc_id] for doc_id in range(20)} | {
        23: prefix + " ",
        24: suffix,
    }
    assert {
        row["doc_id"]: (row["text"], row["n_chars"])
        for row in output_rows
        if row["doc_id"] in texts
    } == {doc_id: (text, len(text)) for doc_id, text in expected.items()}
    assert all(
        has_extra_columns(row) and row["score"] == row["n_words"] == "own"
        for row in output_rows
    )
    pieces = to_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
        .filter("doc_id = 0")
        .orderBy("piece")
    )
    assert (
        library_tokenizer.decode(
            [token for piece in pieces for token in piece["token_ids"]][:-1]
        )
        == texts[0]
    )


def test_pipeline_matches_chained_reference_stages(spark, library_tokenizer, tmp_path):
    rng = random.Random(2)
    exact_dup, near_dup, passage, long_text = (
        random_text(rng, n_words) for n_words in (30, 200, 55, 40_000)
    )
    texts = [
        None,
        "",
        "123",
        exact_dup,
        exact_dup,
        f"{near_dup} more",
        near_dup,
        f"{long_text} {passage}",
        f"{passage} {random_text(rng, 90)}",
    ]
    rows = [*enumerate(texts), (3, exact_dup), (9, passage)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    valid_texts = {
        doc_id: text for doc_id, text in rows if any(map(str.isalpha, text or ""))
    }
    dup_groups = grouped(
        valid_texts, lambda doc_id: "".join(valid_texts[doc_id].split())
    )
    distinct_ids = sorted(
        min(ids, key=lambda doc_id: (-len(valid_texts[doc_id]), doc_id))
        for ids in dup_groups.values()
    )
    clusters = find_similarity_clusters(
        [valid_texts[doc_id] for doc_id in distinct_ids], 5, "0.8"
    )
    deduped_ids = [
        doc_id for idx, doc_id in enumerate(distinct_ids) if idx == min(clusters[idx])
    ]
    remaining_words = remove_repeated_windows(
        [valid_texts[doc_id] for doc_id in deduped_ids], 50
    )
    expected = {
        doc_id: words for doc_id, words in zip(deduped_ids, remaining_words) if words
    }

    paths = str(tmp_path), str(tmp_path / "stages")
    pieces_by_doc = grouped(
        to_rows(corpus_pipeline.run(spark, *paths).orderBy("piece")),
        lambda piece: piece["doc_id"],
    )
    tokens_by_doc = {
        doc_id: [token for piece in pieces for token in piece["token_ids"]][:-1]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert {
        doc_id: library_tokenizer.decode(tokens).split()
        for doc_id, tokens in tokens_by_doc.items()
    } == expected
    dropped = grouped(
        sorted(corpus_pipeline.get_dropped_documents(spark, *paths).collect()),
        lambda row: row.stage,
    )
    assert [[row.doc_id for row in stage_rows] for stage_rows in dropped.values()] == [
        [0, 1, 2],
        [3, 4],
        [6],
        [9],
    ]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0 and {
        "doc_id",
        "token_ids",
        "sequence_id",
        "offset",
    } <= set(packed_df.columns)
