"""Small synthetic corpora and brute-force reference implementations of the operators."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of the operators' internal columns, plus some names that need quoting.
COLLIDING_COLUMN_NAMES = (
    "key",
    "_key",
    "_own_key",
    "_found",
    "_digest",
    "_job",
    "_range",
    "count",
    "row",
    "id",
    "a.b",
    "c`d",
)

# Null, empty and blank texts, null and duplicate ids, a duplicate row, and non-ASCII text.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\v\f\r"),
    (None, "a text without an id"),
    (None, None),
    (903, "one id"),
    (903, "with two different texts"),
    (904, "this very row comes twice in the table"),
    (904, "this very row comes twice in the table"),
    (905, "naïve 🛩️ 日本語\u00a0joined\u2003words \x00 É"),
]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows`, adding columns whose names collide with the operators' internal ones."""
    return spark.createDataFrame(rows, schema).withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMN_NAMES}
    )


def has_extra_columns(row: dict) -> bool:
    return all(row[name] == name for name in COLLIDING_COLUMN_NAMES)


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = random_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def find_similarity_clusters(
    texts: list[str | None], width: int, threshold: str
) -> list[set[int]]:
    """Return each text's connected component in the Jaccard similarity graph, as a set of text indices."""
    sets = [build_shingles(text, width) for text in texts]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    clusters = [{i} for i in range(len(texts))]
    for (a, b), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if clusters[a] is not clusters[b] and overlap >= Fraction(threshold) * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            for i in merged:
                clusters[i] = merged
    return clusters


def remove_repeated_windows(texts: list[str | None], width: int) -> list[list[str]]:
    """Return the words of each text that are not covered by a repeated n-gram of `width` words."""
    documents = [split_words(text) for text in texts]
    doc_ngrams = [
        [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in documents
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    deduped = []
    for words, ngrams in zip(documents, doc_ngrams):
        covered = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        deduped.append([word for i, word in enumerate(words) if i not in covered])
    return deduped


def sha256_hex(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(values: list) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(level: list[str], fan_out: int) -> tuple[str, list[list[dict]]]:
    """Build a Merkle tree bottom-up from leaf digests and return its root and each leaf's inclusion proof."""
    indices, proofs = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        children = [
            level[start : start + fan_out] for start in range(0, len(level), fan_out)
        ]
        for proof, (parent, index) in zip(
            proofs, (divmod(index, fan_out) for index in indices)
        ):
            proof.append(
                {
                    "place": index,
                    "siblings": children[parent][:index]
                    + children[parent][index + 1 :],
                }
            )
        level, indices = [sha256_hex(*digests) for digests in children], [
            index // fan_out for index in indices
        ]
    return level[0], proofs


def build_merkle_proofs(rows: list[tuple], fan_out: int = 2) -> list[dict]:
    """Return the expected manifest inclusion proofs for (group, id, leaf) rows, in leaf order."""
    groups = defaultdict(list)
    for group, doc_id, leaf in sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    ):
        groups[group].append((doc_id, leaf))
    trees = [
        build_merkle_tree([leaf for _, leaf in members], fan_out)
        for members in groups.values()
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    return [
        {
            "doc_id": doc_id,
            "leaf": leaf,
            "subroot": subroot,
            "root": root,
            "proof": proof + subroot_proof,
        }
        for members, (subroot, proofs), subroot_proof in zip(
            groups.values(), trees, subroot_proofs
        )
        for (doc_id, leaf), proof in zip(members, proofs)
    ]


def compute_root_from_proof(leaf: str, proof: list[dict]) -> str:
    for segment in proof:
        leaf = sha256_hex(
            *segment["siblings"][: segment["place"]],
            leaf,
            *segment["siblings"][segment["place"] :],
        )
    return leaf


def find_periodic_runs(words: list, min_words: int) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each periodic run, found by comparing the text with shifts of itself."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for shift in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(codes[shift:] == codes[:-shift], prepend=False, append=False)
        ).tolist()
        for start, stop in zip(edges[::2], edges[1::2]):
            if stop + shift - start >= max(min_words, 2 * shift):
                periods.setdefault((start, stop + shift - start), shift)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]
