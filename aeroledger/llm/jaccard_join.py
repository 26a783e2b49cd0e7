"""Classes of near duplicates, by an exact Jaccard join on parity sketches (see `parity_sketch`).

1. Blocks are counted over the corpus. A set with more than d blocks of its own has no partner, which settles most
   documents. Of the rest, equal sets become one.
2. Each set probes with its d + 1 rarest blocks. Similar sets are sure to share a probe, while blocks that boilerplate
   makes common are seldom probed. The sets with one probe are a bucket.
3. A set in an oversized bucket is verified against the most typical set of those buckets, its hub. If it is similar,
   the hub is its leader; any other set is its own. That takes linear time, and a bucket whose sets all have one leader
   is settled, however large it is.
4. Each other bucket goes to the best leader among its sets, so a set travels once for all buckets that go together.
   There the sets are joined on their probes, and each pair is filtered by Hamming distance and verified. What one
   leader receives is cut into tiles of bounded size, and its close sets meet only the fringe that the triangle
   inequality cannot rule out.

No link is lost, and no list of pairs is ever built. Buckets are never chained, so a long series of revisions costs in
proportion to its length. Only the sets that share buckets with one leader's without being close cost quadratic work,
which is spread over the cluster.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.llm.batches import extend, checkpoint_and_release_shuffles
from aeroledger.llm.columns import (
    left_join_results,
    document_key,
    select_documents_by_key,
    get_shuffle_partitions,
    text_or_empty,
)
from aeroledger.llm.parity_sketch import BAND_MASK, Sketcher
from aeroledger.operators.components import connected_components
from aeroledger.operators.joins import join_aggregates

# A bucket with more sets than this is oversized.
MAX_BUCKET_SETS = 32
# A tile holds two slices of about this weight. A set weighs its shingles plus _SET_WEIGHT.
SLICE_WEIGHT = 1_000_000
_SET_WEIGHT = 500
# Smaller slices put more tasks to work, but none is cut below this many sets for that reason alone.
_MIN_SETS_PER_SLICE = 100


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = False,
    slice_weight: int = SLICE_WEIGHT,
) -> DataFrame:
    """One row for each row of `docs`: `id_col`, `n_shingles`, `component_id` and `component_size`.

    A document's set holds its distinct runs of `shingle_words` words, with A-Z lower-cased; a shorter text has its
    whole sequence of words as the only one. Two documents are linked if their Jaccard similarity is at least
    `threshold`, and `component_id` is the smallest id that links reach. A text without words is linked with nothing.
    Rows with null or repeated ids are linked like any others; a class without any id has a null `component_id`.

    With `count_links`, `n_links` tells how many other rows each is linked with. That needs every similar pair of
    different sets verified, so all sets go through the tiles, and a large group takes quadratic time.
    """
    classes = _compute_clusters(
        docs,
        Sketcher(shingle_words, threshold),
        id_col,
        text_col,
        count_links,
        slice_weight,
    )
    return classes.select(
        F.col("key.id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.col("first.id").alias("component_id"),
        "component_size",
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One unchanged row for each class of `near_duplicate_classes`: the one with the smallest id, null coming last."""
    classes = _compute_clusters(
        docs, Sketcher(shingle_words, threshold), id_col, text_col
    )
    return select_documents_by_key(
        docs, classes.filter(F.col("key") == F.col("first")), id_col, text_col
    )


def _compute_clusters(
    docs: DataFrame,
    sketcher: Sketcher,
    id_col: str,
    text_col: str,
    count_links: bool = False,
    slice_weight: int = SLICE_WEIGHT,
) -> DataFrame:
    """Each row's `key`, the `size` of its set, the `first` key of its class, `component_size` and `n_links`."""
    texts = docs.select(
        document_key(id_col, text_col).alias("key"),
        text_or_empty(text_col).alias("text"),
    )
    rows = checkpoint_and_release_shuffles(
        _build_shingle_sets(
            texts,
            checkpoint_and_release_shuffles(_count_unique_blocks(texts, sketcher)),
            sketcher,
        )
    )
    candidates = rows.filter(F.isnotnull("digest"))
    alike = (F.first(name).alias(name) for name in ("size", "slack", "shingles"))
    sets = checkpoint_and_release_shuffles(
        candidates.groupBy("digest").agg(F.count("*").alias("copies"), *alike)
    )
    labels = _find_set_components(sets, sketcher, count_links, slice_weight)

    labelled = join_aggregates(
        candidates.select("key", "size", "digest"), labels, ["digest"]
    )
    firsts = labelled.groupBy("component").agg(
        F.expr("min(struct(key.id IS NULL, key)).key AS first"),
        F.count("*").alias("component_size"),
    )
    alone = rows.filter(F.isnull("digest"))
    alone = alone.selectExpr(
        "key", "size", "key AS first", "1L AS component_size", "0L AS n_links"
    )
    return (
        join_aggregates(labelled, firsts, ["component"])
        .select(alone.columns)
        .unionByName(alone)
    )


def _find_set_components(
    sets: DataFrame, sketcher: Sketcher, count_links: bool, slice_weight: int
) -> DataFrame:
    """For the `digest` of each distinct set, its `component` and, if they are counted, the `n_links` of each copy."""
    placed = checkpoint_and_release_shuffles(
        _verify_against_hubs(
            sets,
            checkpoint_and_release_shuffles(_select_probes(sets, sketcher)),
            sketcher,
            not count_links,
        )
    )
    tiles = _tiles(
        checkpoint_and_release_shuffles(
            _collect_bucket_members(placed).join(sets, "digest")
        ),
        slice_weight,
    )
    if count_links:
        tiles = tiles.join(
            placed.selectExpr("digest", "probes AS all_probes"), "digest"
        )
    links = tiles.groupBy("hub", "left_slice", "right_slice").applyInArrow(
        lambda tile: sketcher.link_tile(tile, count_links),
        "src binary, dst binary, partners long",
    )
    if count_links:
        links = checkpoint_and_release_shuffles(links)
        partners = links.groupBy(F.col("src").alias("digest")).agg(
            F.sum("partners").alias("partners")
        )
        sets = sets.join(partners, "digest", "left")

    hub_links = placed.filter("is_close").selectExpr(
        "digest AS src", "own_hub.digest AS dst"
    )
    labels = connected_components(
        hub_links.union(links.select("src", "dst"))
    ).withColumnRenamed("node", "digest")
    n_links = "copies - 1 + ifnull(partners, 0)" if count_links else "bigint(NULL)"
    return sets.join(labels, "digest", "left").selectExpr(
        "digest", "ifnull(component, digest) AS component", f"{n_links} AS n_links"
    )


def _count_unique_blocks(texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    """For each id (`key`) that only one row has, how many blocks no other row has, band by band (`own_blocks`)."""
    named = texts.selectExpr("key.id AS key", "text")
    repeated = named.groupBy("key").count().filter(F.col("count") > 1)
    return (
        extend(named, sketcher.shingling(), sketcher.blocking(), keep=["key", "blocks"])
        .select("key", F.explode("blocks").alias("block"))
        .groupBy("block")
        .agg(F.count("*").alias("holders"), F.min("key").alias("key"))
        .filter("holders = 1")
        .groupBy("key", _block_band())
        .count()
        .groupBy("key")
        .agg(F.collect_list("count").alias("own_blocks"))
        .join(repeated, "key", "left_anti")
    )


def _build_shingle_sets(
    texts: DataFrame, own_blocks: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Each row's `key`, `size` and `slack`, with `digest` and `shingles` only if it can have a partner."""
    step = sketcher.shingling()
    sets = extend(
        left_join_results(texts, F.col("key.id"), own_blocks),
        step,
        keep=["key", "own_blocks", *step.fields],
    )
    is_open = F.expr(
        "ifnull(array_size(filter(own_blocks, own -> own > slack)), 0) < bands"
    )
    needed = (
        F.when(is_open, F.col(name)).alias(name) for name in ("digest", "shingles")
    )
    return sets.select("key", "size", "slack", *needed)


def _select_probes(sets: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Each set's `probes`, the shared blocks among its d + 1 rarest of each band, and how `typical` its blocks are."""
    blocks = extend(sets, sketcher.blocking(), keep=["digest", "slack", "blocks"])
    blocks = blocks.select("digest", "slack", F.explode("blocks").alias("block"))
    shared = (
        blocks.groupBy("block").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    return (
        join_aggregates(blocks, shared, ["block"])
        .fillna({"holders": 1})
        .groupBy("digest", "slack", _block_band())
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "block"))).alias("rarest"),
            F.avg("holders").alias("mean"),
        )
        .withColumn(
            "probes",
            F.expr(
                "filter(slice(rarest, 1, int(slack) + 1), one -> one.holders > 1).block"
            ),
        )
        .filter(F.size("probes") > 0)
        .groupBy("digest")
        .agg(
            F.flatten(F.collect_list("probes")).alias("probes"),
            F.max("mean").alias("typical"),
        )
    )


def _verify_against_hubs(
    sets: DataFrame, probes: DataFrame, sketcher: Sketcher, use_hubs: bool
) -> DataFrame:
    """The rows of `probes`, those in an oversized bucket with their `own_hub` and how they stand to it.

    A set `is_close` if it is similar to the hub, and `is_remote` if it cannot be similar to any that is.
    """
    probing = probes.select("digest", "typical", F.explode("probes").alias("block"))
    buckets = probing.groupBy("block").agg(
        F.count("*").alias("sets"), F.expr("max(struct(typical, digest)) AS best")
    )
    oversized = buckets.filter((F.col("sets") > MAX_BUCKET_SETS) & use_hubs)
    chosen = (
        join_aggregates(probing, oversized, ["block"], "inner")
        .groupBy("digest")
        .agg(F.max("best").alias("own_hub"))
    )
    hubs = sets.selectExpr("digest AS hub", "shingles AS hub_shingles")
    sizes = F.col("common"), F.col("size"), F.size("hub_shingles")
    standings = (
        join_aggregates(
            chosen.withColumn("hub", F.col("own_hub.digest")).join(sets, "digest"),
            hubs,
            ["hub"],
        )
        .withColumn(
            "common", F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
        )
        .withColumns(
            {
                "is_close": sketcher.is_similar(*sizes),
                "is_remote": ~sketcher.may_share_partner(*sizes),
            }
        )
        .select("digest", "own_hub", "is_close", "is_remote")
    )
    return probes.join(standings, "digest", "left")


def _collect_bucket_members(placed: DataFrame) -> DataFrame:
    """The sets of the unsettled buckets, once for each leader (`hub`) that any go to, with the `probes` of those."""
    leader = "IF(is_close, own_hub, struct(typical, digest)) AS leader"
    probing = placed.selectExpr("digest", leader, "explode(probes) AS block")
    buckets = probing.groupBy("block").agg(
        F.min("leader").alias("worst"), F.max("leader").alias("best")
    )
    unsettled = buckets.filter("worst != best").selectExpr(
        "block", "best.digest AS hub"
    )
    standing = (
        f"({name} AND own_hub.digest = hub) IS TRUE AS {name}"
        for name in ("is_close", "is_remote")
    )
    return (
        join_aggregates(probing.drop("leader"), unsettled, ["block"], "inner")
        .groupBy("digest", "hub")
        .agg(F.collect_list("block").alias("probes"))
        .join(placed.drop("probes"), "digest")
        .selectExpr("digest", "hub", "probes", *standing)
    )


def _tiles(members: DataFrame, slice_weight: int) -> DataFrame:
    """Copies of the sets for the tiles (`hub`, `left_slice`, `right_slice`) in which they have to meet others.

    The slices of a hub's members hold first its remote sets, then its fringe and then its close sets. Close sets are
    already connected, so they meet only the fringe, and travel nowhere if there is none.
    """
    busy_slices = math.isqrt(2 * get_shuffle_partitions(members))

    def slices(chosen: Column) -> Column:
        needed = F.ceil(
            F.sum(F.when(chosen, F.col("size") + _SET_WEIGHT).otherwise(0))
            / slice_weight
        )
        return F.greatest(
            needed,
            F.least(
                F.ceil(F.count_if(chosen) / _MIN_SETS_PER_SLICE), F.lit(busy_slices)
            ),
        )

    rings = {
        "remote": "is_remote",
        "fringe": "NOT (is_remote OR is_close)",
        "near": "is_close",
    }
    plans = members.groupBy("hub").agg(
        *(slices(F.expr(chosen)).alias(ring) for ring, chosen in rings.items())
    )
    own = """
        CASE
            WHEN is_remote THEN pmod(xxhash64(digest), remote)
            WHEN is_close THEN remote + fringe + pmod(xxhash64(digest), near)
            ELSE remote + pmod(xxhash64(digest), fringe)
        END
    """
    others = "sequence(if(is_close, remote, 0L), remote + fringe + if(is_remote OR is_close, 0L, near) - 1)"
    return (
        join_aggregates(members, plans.filter("remote + fringe > 0"), ["hub"], "inner")
        .filter("fringe > 0 OR NOT is_close")
        .withColumn("own", F.expr(own))
        .withColumn("other", F.explode(F.expr(others)))
        .selectExpr(
            "hub",
            "least(own, other) AS left_slice",
            "greatest(own, other) AS right_slice",
            "own <= other AS is_left",
            "own >= other AS is_right",
            "digest",
            "copies",
            "shingles",
            "probes",
        )
    )


def _block_band() -> Column:
    return F.col("block").bitwiseAND(BAND_MASK).alias("band")
