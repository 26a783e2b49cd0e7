"""Tests that URL rules take precedence and character n-gram models classify the unmatched URLs."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from statistics import fmean, pstdev, pvariance

import pytest

from aeroledger.llm import queries, url_filter
from tests.conftest import get_data_set
from tests.llm.corpora import has_extra_columns, uses_python_udf, table
from tests.support.data import to_rows

PAGES_SCHEMA = "page_id long, url string"

# All URLs in this file are synthetic test data.
EXPECTED_RULE_MATCHES = {
    "https://A.Example.NET/en/x?q=/de/#top": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net?x=/en/": ("example.net", "", None, None),
    "http://example.net:80/": ("example.net:80", "/", None, None),
    "http://internet/": ("internet", "/", None, None),
    "x://org/fr/\n://example.com/de/": (
        "org",
        "/fr/\n://example.com/de/",
        "org/fr/",
        "allow",
    ),
    "http://É.example.com/de/": ("É.example.com", "/de/", "example.com/de/", "block"),
    "example.net/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    rng = random.Random(seed)
    words = {
        False: ["news", "library", "science", "museum", "city"],
        True: ["casino", "pills", "jackpot", "loans", "xx"],
    }
    labels = [rng.random() < 0.3 for _ in range(count)]
    return [
        (
            f"https://{'-'.join(rng.sample(words[label], 2))}.test/{rng.randrange(10**5)}",
            label,
        )
        for label in labels
    ]


class ReferenceUrlModels:
    """Pure-Python reference implementation of the two order-4 Witten-Bell models and their calibration."""

    def __init__(self, examples: set[tuple[str, bool]]) -> None:
        held_out = {
            row
            for row in examples
            if zlib.crc32("/".join(re.split("[/?#]", row[0])[2:4]).encode()) % 5 == 0
        }
        self.following = defaultdict(Counter)
        for url, is_rejected in examples - held_out:
            for context, char in self.events(url):
                for start in range(5):
                    self.following[is_rejected, context[start:]][char] += 1
        neg, pos = (
            [self.log_ratio(url) for url, label in held_out if label == target]
            for target in (False, True)
        )
        self.slope = (fmean(pos) - fmean(neg)) / fmean(
            [pvariance(neg), pvariance(pos)], [len(neg), len(pos)]
        )
        self.intercept = (
            math.log(len(pos) / len(neg)) - self.slope * (fmean(neg) + fmean(pos)) / 2
        )
        surprisals = [self.surprise(url) for url, label in held_out if label]
        self.max_surprise = fmean(surprisals) + 3 * pstdev(surprisals)

    @staticmethod
    def events(url: str) -> list[tuple[str, str]]:
        padded = "\x02" * 4 + url.lower() + "\x03"
        return [(padded[idx - 4 : idx], padded[idx]) for idx in range(4, len(padded))]

    def surprises(self, url: str, is_rejected: bool) -> list[float]:
        surprisals = []
        for context, char in self.events(url):
            probability = 1 / 256
            for counts in (
                self.following[is_rejected, context[start:]]
                for start in reversed(range(5))
            ):
                if counts.total() >= 3:
                    probability = (counts[char] + len(counts) * probability) / (
                        counts.total() + len(counts)
                    )
            surprisals.append(-math.log(probability))
        return surprisals

    def surprise(self, url: str) -> float:
        return max(
            self.surprises(url, True)[re.match(r"(\w*://)?[^/?#]*", url).end() :]
        )

    def log_ratio(self, url: str) -> float:
        return fmean(self.surprises(url, False)) - fmean(self.surprises(url, True))

    def verdict(self, url: str) -> str:
        exceeds_threshold = self.slope * self.log_ratio(
            url
        ) + self.intercept > math.log(9)
        return (
            "block"
            if exceeds_threshold and self.surprise(url) <= self.max_surprise
            else "allow"
        )


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(
        generate_labelled_urls(5, 400), "url string, rejected boolean"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return url_filter.fit_url_model(labelled)


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    result_df = url_filter.apply_rules(
        table(spark, list(enumerate(EXPECTED_RULE_MATCHES)), PAGES_SCHEMA),
        queries.URL_RULES,
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in result_df.collect()
    } == EXPECTED_RULE_MATCHES


def test_model_classifies_unseen_urls_without_overriding_rules(spark, model):
    unseen = dict(generate_labelled_urls(6, 200))
    edge_cases = [
        None,
        "",
        "🛩️",
        "https://casino-pills.trusted.test/",
        *["https://news.test/" + "a" * 200_000] * 2,
    ]
    pages_df = table(
        spark, [(None, url) for url in [*unseen, *edge_cases]], PAGES_SCHEMA
    )
    rows = to_rows(
        url_filter.filter_urls(
            pages_df, [url_filter.UrlRule("trusted.test", "/", "allow")], model=model
        )
    )
    assert Counter(row["url"] for row in rows) == Counter(
        [*unseen, *edge_cases]
    ) and all(map(has_extra_columns, rows))
    by_url = {row["url"]: row for row in rows}
    assert sum(
        (by_url[url]["verdict"] == "block") == label for url, label in unseen.items()
    ) >= 0.98 * len(unseen)
    assert sum(
        (by_url[url]["block_probability"] - label) ** 2 for url, label in unseen.items()
    ) <= 0.02 * len(unseen)
    assert [
        (by_url[url]["verdict"], by_url[url]["log_ratio"]) for url in edge_cases[:2]
    ] == [("allow", None)] * 2
    assert (
        by_url[edge_cases[3]]["verdict"] == "allow"
        and by_url[edge_cases[3]]["log_ratio"] > 0
    )


@pytest.mark.parametrize(
    "common_grams",
    [url_filter.COMMON_GRAMS, 100, 1],
    ids=["broadcast", "split", "shuffled"],
)
def test_scores_match_reference_witten_bell_models(
    spark, labelled, model, monkeypatch, common_grams
):
    monkeypatch.setattr(url_filter, "COMMON_GRAMS", common_grams)
    reference = ReferenceUrlModels(set(map(tuple, labelled.collect())))
    urls = [
        "https://casino-news.test/1",
        "ftp://🛩.other/",
        "x",
        "a" * 3000,
        *dict(generate_labelled_urls(7, 100)),
    ]
    scored_rows = url_filter.score_urls(
        spark.createDataFrame([(url,) for url in urls], "url string"), model
    ).collect()
    assert sorted(row.url for row in scored_rows) == sorted(urls)
    for row in scored_rows:
        assert row.log_ratio == pytest.approx(reference.log_ratio(row.url), abs=1e-6)
        assert row.surprise == pytest.approx(reference.surprise(row.url), abs=1e-6)


@pytest.mark.parametrize(
    "urls", [{}, {"http://a.net/": "block", "http://b.com/": "allow"}]
)
def test_falls_back_to_rules_without_examples_of_both_classes(spark, urls):
    result_df = url_filter.filter_urls(
        table(spark, list(enumerate(urls)), PAGES_SCHEMA), queries.URL_RULES
    )
    assert {row.url: row.verdict for row in result_df.collect()} == urls


def test_url_verdicts_query_classifies_every_page_and_models_agree_with_rules(
    spark, sample
):
    result_df = queries.url_verdicts(spark, sample.dir)
    rows = to_rows(result_df)
    assert sorted(row["page_id"] for row in rows) == sorted(
        page["page_id"] for page in sample.rows("pages")
    )
    agreement = [
        (row["block_probability"] > 0.5) == (row["verdict"] == "block")
        for row in rows
        if row["rule"]
    ]
    assert sum(agreement) >= 0.9 * len(agreement) > 0
    assert {row["verdict"] for row in rows} == {
        "allow",
        "block",
    } and not uses_python_udf(result_df)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_url_verdicts_query_matches_reference_and_does_not_block_entire_tld(
    spark, size
):
    sample = get_data_set(size)
    urls = {page["page_id"]: page["url"] for page in sample.rows("pages")}
    rows = queries.url_verdicts(spark, sample.dir).collect()
    reference = ReferenceUrlModels(
        {(urls[row.page_id], row.verdict == "block") for row in rows if row.rule}
    )
    unmatched_rows = [row for row in rows if not row.rule]
    assert [row.verdict for row in unmatched_rows] == [
        reference.verdict(urls[row.page_id]) for row in unmatched_rows
    ]
    dot_com_verdicts = [
        row.verdict for row in unmatched_rows if row.host.endswith(".com")
    ]
    assert dot_com_verdicts.count("block") < 0.2 * len(dot_com_verdicts)
