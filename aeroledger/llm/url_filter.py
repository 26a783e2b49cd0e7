"""Rule-based URL filtering, with a fallback to the likelihood ratio of two character-level language models.

One Markov model is trained on accepted URLs and one on rejected URLs. Both are variable-order: a context is used only
if it meets a minimum count, and Witten-Bell smoothing interpolates each context with the next shorter one. A URL's
score is its length-normalised log-likelihood ratio. Whole site sections (a host plus the first path segment) are held
out to calibrate that score into a probability.

The ratio is unreliable for a URL that is very unlikely under both models. The holdout set is therefore also used to
estimate a character surprisal threshold for rejected URLs, above which a URL is an outlier and the model abstains. The
host is excluded from this check, since unseen hosts are common and always have high surprisal.

The models are n-gram count tables aggregated over the labelled URLs. URLs are deduplicated before scoring. The ratios
of the common n-grams, whose number is bounded, are broadcast; only rare n-grams are shuffled, which avoids hot keys.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.llm.columns import left_join_results, column, text_or_empty
from aeroledger.operators.joins import join_aggregates
from aeroledger.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# Site sections are hashed into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 5
# A URL is an outlier if its surprisal is over this many standard deviations above the mean of held-out rejected URLs.
OUTLIER_STDDEVS = 3
# An n-gram is common if its share of all occurrences exceeds 1 / COMMON_GRAMS, so fewer than this many are broadcast.
COMMON_GRAMS = 200_000
# The shortest context backs off to a uniform distribution over an alphabet of this size.
_ALPHABET_SIZE = 256
_START, _END = "\x02", "\x03"
# Log ratios are summed as fixed-point integers so that scores do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000
_MIN_VARIANCE = 1e-4
_SCHEME_AND_AUTHORITY_PATTERN = "^(?:[^/?#]*://)?[^/?#]*"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """A rule that assigns `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    host: str
    path: str
    verdict: str


class UrlModel(NamedTuple):
    """N-gram counts (`gram`, `accepted`, `rejected`) of all orders, log-odds calibration and a surprisal threshold."""

    counts: DataFrame
    order: int
    min_context_count: int
    slope: float | None = None
    intercept: float | None = None
    max_surprise: float = math.inf


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url_col: str = "url",
    model: UrlModel | None = None,
    max_probability: float = 0.9,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and the columns of `score_urls` to every row.

    The longest matching rule determines the verdict. Unmatched URLs are blocked if the model's probability exceeds
    `max_probability` and their surprisal is at most its `max_surprise`. If no `model` is given, one is fitted on the
    URLs that match a rule. A null or empty URL has no score and is allowed, as is every unmatched URL if the model is
    uncalibrated. Ids are ignored, duplicate rows get identical results, and an empty input produces an empty result.
    """
    with_rules = apply_rules(pages, rules, url_col)
    if model is None:
        model = fit_url_model(
            with_rules.select(
                column(url_col).alias("url"),
                (F.col("verdict") == BLOCK).alias("rejected"),
            )
        )
    is_inlier = F.col("surprise") <= model.max_surprise
    model_verdict = F.when(
        is_inlier & (F.col("block_probability") > max_probability), BLOCK
    ).otherwise(ALLOW)
    return score_urls(with_rules, model, url_col).withColumn(
        "verdict", F.coalesce("verdict", model_verdict)
    )


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> DataFrame:
    """Add `host` and `path`, plus the `rule` (host + path) and `verdict` of the longest matching rule, if any.

    The host follows the first `://` and has A-Z lower-cased; without `://`, host and path are empty. Ties between
    rules of equal length go to the first listed. Rules are inlined in the query plan, so this suits hand-written lists.
    """
    host = F.translate(
        F.regexp_extract(text_or_empty(url_col), "://([^/?#]*)", 1),
        _UPPER_CASE,
        _UPPER_CASE.lower(),
    )
    parsed = pages.withColumns(
        {
            "host": host,
            "path": F.regexp_extract(text_or_empty(url_col), "://[^/?#]*([^?#]*)", 1),
        }
    )
    matches = (
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    longest_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def is_holdout(url: Column) -> Column:
    """Return whether a URL is held out of training for calibration, based on its host and first path segment."""
    section = F.regexp_extract(F.lower(url), "^(?:[^/?#]*://)?([^/?#]*/?[^/?#]*)", 1)
    return F.crc32(section.cast("binary")) % CALIBRATION_FOLDS == 0


def fit_url_model(
    labelled: DataFrame, order: int = 4, min_context_count: int = 3
) -> UrlModel:
    """Train and calibrate both models on the distinct (`url`, `rejected`) rows where neither value is missing.

    Contexts have up to `order` characters. Calibration uses linear discriminant analysis of the holdout scores. It is
    skipped unless the holdout set contains both classes and its rejected URLs score higher on average.
    """
    examples = labelled.filter("url != '' AND rejected IS NOT NULL").select(
        "url", "rejected"
    )
    examples = materialize(examples.distinct())
    held_out = is_holdout(F.col("url"))
    counts = (
        examples.filter(~held_out)
        .select(
            "rejected", F.explode(_extract_ngrams(F.col("url"), order)).alias("gram")
        )
        .groupBy("gram")
        .agg(
            F.count_if(~F.col("rejected")).alias("accepted"),
            F.count_if("rejected").alias("rejected"),
        )
        .select(
            F.explode(_ngram_suffixes(F.col("gram"), order)).alias("gram"),
            "accepted",
            "rejected",
        )
        .groupBy("gram")
        .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    )
    model = UrlModel(materialize(counts), order, min_context_count)

    class_stats = score_urls(examples.filter(held_out), model).groupBy("rejected")
    outlier_threshold = F.avg("surprise") + OUTLIER_STDDEVS * F.stddev_pop("surprise")
    class_stats = sorted(
        class_stats.agg(
            F.count("*"), F.avg("log_ratio"), F.var_pop("log_ratio"), outlier_threshold
        ).collect()
    )
    if len(class_stats) < 2:
        return model
    (_, num_accepted, accepted_mean, accepted_var, _), (
        _,
        num_rejected,
        rejected_mean,
        rejected_var,
        max_surprise,
    ) = class_stats
    if rejected_mean <= accepted_mean:
        return model
    slope = (rejected_mean - accepted_mean) / max(
        (num_accepted * accepted_var + num_rejected * rejected_var)
        / (num_accepted + num_rejected),
        _MIN_VARIANCE,
    )
    intercept = (
        math.log(num_rejected / num_accepted)
        - slope * (accepted_mean + rejected_mean) / 2
    )
    return model._replace(
        slope=round(slope, 6),
        intercept=round(intercept, 6),
        max_surprise=round(max_surprise, 6),
    )


def score_urls(rows: DataFrame, model: UrlModel, url_col: str = "url") -> DataFrame:
    """Add `log_ratio`, `surprise` and `block_probability`.

    `log_ratio` is in nats per character, and is positive if the URL is more likely under the rejected-URL model.
    `surprise` is the maximum surprisal of any character after the host under that model, in nats.
    """
    key = F.unhex(F.substring(F.sha2(text_or_empty(url_col), 256), 1, 32))
    urls = (
        rows.filter(text_or_empty(url_col) != "")
        .select(key.alias("key"), text_or_empty(url_col).alias("url"))
        .distinct()
    )
    ngrams = (
        urls.withColumn(
            "host_end",
            F.length(
                F.regexp_extract(F.lower("url"), _SCHEME_AND_AUTHORITY_PATTERN, 0)
            ),
        )
        .select(
            "key",
            "host_end",
            F.posexplode(_extract_ngrams(F.col("url"), model.order)).alias(
                "place", "gram"
            ),
        )
        .selectExpr("key", "gram", "place >= host_end AS after_host")
    )
    ratios = materialize(
        _score_ngrams(ngrams.groupBy("gram").agg(F.count("*").alias("uses")), model)
    )
    is_common = (
        F.col("uses") > (ratios.agg(F.sum("uses")).first()[0] or 0) / COMMON_GRAMS
    )
    common_ratios = F.broadcast(ratios.filter(is_common))
    rare_ngrams = ngrams.join(common_ratios, "gram", "left_anti").join(
        ratios.filter(~is_common).hint("merge"), "gram"
    )
    scores = (
        ngrams.join(common_ratios, "gram")
        .unionByName(rare_ngrams)
        .withColumn("surprise", F.when(F.col("after_host"), F.col("surprise")))
        .groupBy("key")
        .agg(
            (F.sum("units") / F.count("*") / _FIXED_POINT_SCALE).alias("log_ratio"),
            F.max("surprise").alias("surprise"),
        )
    )
    log_odds = F.col("log_ratio") * F.lit(model.slope) + F.lit(model.intercept)
    return left_join_results(
        rows, key, scores.withColumn("block_probability", 1 / (1 + F.exp(-log_odds)))
    )


def _score_ngrams(ngrams: DataFrame, model: UrlModel) -> DataFrame:
    """Add the fixed-point log ratio (`units`) and surprisal (`surprise`) of each n-gram's last character."""
    classes = ("accepted", "rejected")
    context = F.expr("left(ending, length(ending) - 1)")
    counts = model.counts.withColumnRenamed("gram", "ending")
    contexts = counts.groupBy(context.alias("context")).agg(
        *(F.sum(name).alias(f"{name}_total") for name in classes),
        *(F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in classes),
    )
    suffixes = ngrams.select(
        "*",
        F.posexplode(_ngram_suffixes(F.col("gram"), model.order)).alias(
            "depth", "ending"
        ),
    )
    suffix_stats = join_aggregates(
        join_aggregates(suffixes, counts, ["ending"]).withColumn("context", context),
        contexts,
        ["context"],
    )
    level = F.struct(
        "depth",
        *(f"{name}{suffix}" for name in classes for suffix in ("", "_total", "_kinds")),
    )

    def smoothed_probability(name: str) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            total = level[f"{name}_total"]
            num_distinct = level[f"{name}_kinds"]
            smoothed = (
                F.coalesce(level[name], F.lit(0)) + num_distinct * lower_order_prob
            ) / (total + num_distinct)
            return F.when(total >= max(model.min_context_count, 1), smoothed).otherwise(
                lower_order_prob
            )

        return F.aggregate("levels", F.lit(1 / _ALPHABET_SIZE), interpolate)

    scaled_log_ratio = F.round(
        F.log(smoothed_probability("rejected") / smoothed_probability("accepted"))
        * _FIXED_POINT_SCALE
    ).cast("long")
    levels = suffix_stats.groupBy("gram", "uses").agg(
        F.sort_array(F.collect_list(level)).alias("levels")
    )
    surprisal = F.round(-F.log(smoothed_probability("rejected")), 6)
    return levels.select(
        "gram", "uses", scaled_log_ratio.alias("units"), surprisal.alias("surprise")
    )


def _extract_ngrams(url: Column, order: int) -> Column:
    """Return the character n-grams of length `order` + 1 of the lower-cased URL, padded with start and end markers."""
    padded = F.concat(F.lit(_START * order), F.lower(url), F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _ngram_suffixes(ngram: Column, order: int) -> Column:
    """Return the suffixes of an n-gram, from shortest to longest."""
    return F.array(*(F.right(ngram, F.lit(length + 1)) for length in range(order + 1)))
