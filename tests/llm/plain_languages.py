"""Pure-Python reference implementation of word-level language identification, used to verify the operator."""

import math
import unicodedata
from collections import Counter, defaultdict

from aeroledger.llm.language_id import (
    MAX_WORD_EVIDENCE,
    MIN_SCRIPT_SHARE,
    SCRIPT_RANGES,
)
from tests.llm.corpora import split_words


def get_letter_scripts(word: str) -> list[str]:
    """Return the Unicode script of each letter in `word`."""
    blocks = [
        (name, *block) for name, ranges in SCRIPT_RANGES.items() for block in ranges
    ]
    code_points = [ord(letter) for letter in word if letter.isalpha()]
    return [
        next((name for name, first, last in blocks if first <= point <= last), "other")
        for point in code_points
    ]


def get_ngram_buckets(word: str) -> list[int]:
    """Return the hash bucket of each character n-gram that contains a letter and no interior word boundary."""
    symbols = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0
        for char in f" {word} "
    ]
    buckets = []
    for ngram in (
        symbols[i : i + length]
        for length in range(1, 5)
        for i in range(len(symbols) - length + 1)
    ):
        if any(ngram) and all(ngram[1:-1]):
            hash_value = 0
            for symbol in ngram:
                hash_value = (hash_value + symbol + 1) * 0x9E3779B1 % 2**32
                hash_value ^= hash_value >> 15
            buckets.append(hash_value >> 16)
    return buckets


class ReferenceLanguageModel:
    """Character n-gram naive Bayes model trained on (text, language) examples."""

    def __init__(self, examples: list[tuple[str, str]]) -> None:
        ngrams = defaultdict(Counter)
        scripts = defaultdict(Counter)
        for (word, lang), count in Counter(
            (word, lang) for text, lang in examples for word in split_words(text)
        ).items():
            for counts, features in (
                (ngrams, get_ngram_buckets(word)),
                (scripts, get_letter_scripts(word)),
            ):
                for feature in features:
                    counts[lang][feature] += count
        self.grams, self.scripts = (
            {lang: _normalize_counts(counter) for lang, counter in counters.items()}
            for counters in (ngrams, scripts)
        )

    def written(self, word: str) -> dict[str, int]:
        """Count, per language, the letters of `word` that belong to a script the language uses."""
        scripts = get_letter_scripts(word)
        return {
            lang: sum(shares[script] >= MIN_SCRIPT_SHARE for script in scripts)
            for lang, shares in self.scripts.items()
        }

    def scores(self, word: str) -> dict[str, float]:
        letter_counts = self.written(word)
        evidence = {
            lang: 0.0
            for lang, count in letter_counts.items()
            if count == max(letter_counts.values())
        }
        for bucket in get_ngram_buckets(word):
            background = (
                sum(probs[bucket] for probs in self.grams.values()) / len(self.grams)
                + 1e-9
            )
            for lang in evidence:
                evidence[lang] += (
                    math.log(0.99 * self.grams[lang][bucket] / background + 0.01) / 4
                )
        clipped = {
            lang: max(score - max(evidence.values()), -MAX_WORD_EVIDENCE)
            for lang, score in evidence.items()
        }
        return dict.fromkeys(letter_counts, -math.inf) | clipped


def best_labelling_score(scores: list[dict[str, float]], penalty: float) -> float:
    """Return the Viterbi score: the maximum, over all labellings, of total word score minus switch penalties."""
    totals = scores[0]
    for word_scores in scores[1:]:
        switch_score = max(totals.values()) - penalty
        totals = {
            lang: max(total, switch_score) + word_scores[lang]
            for lang, total in totals.items()
        }
    return max(totals.values())


def _normalize_counts(counts: Counter) -> Counter:
    total = counts.total()
    return Counter({feature: count / total for feature, count in counts.items()})
