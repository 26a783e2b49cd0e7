"""Build a Merkle manifest of a table, stored as a content-addressed DAG, and generate row inclusion proofs.

The rows of each group form the leaves of one tree. The roots of those trees (subroots) form the leaves of a top-level
tree, whose root is the manifest root. Each level is built by splitting the level below into runs of up to `fan_out`
consecutive nodes and taking the SHA-256 of each run's concatenated hex digests, until a single node remains.

An inner node is stored as a record that maps its digest to its children. A proof request traverses the tree from the
root: at each node, one base-`fan_out` digit of the leaf's rank selects a child, and that child's siblings form the
next path segment. The proof is the path in reverse order.

Records are grouped into pages that span a few levels and are keyed by the digest of their top node, so one join
traverses a whole page and identical subtrees are deduplicated. Requests whose ranks share a prefix share that part of
the traversal. No step aggregates more than one page, regardless of group size, and leaf proofs are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.functions.evaluation import once
from aeroledger.llm.columns import column
from aeroledger.operators.joins import broadcast_if_small, join_aggregates
from aeroledger.operators.numbering import with_global_row_number
from aeroledger.sinks.folders import published
from aeroledger.workspace import materialize

# Limit on the total number of children of a page's bottom level. This determines the number of levels per page.
PAGE_WIDTH = 64

_PATH_SCHEMA = "array<struct<place: int, siblings: array<string>>>"
_RECORDS_SCHEMA = "array<struct<digest: string, children: array<string>>>"


@dataclass(frozen=True)
class ManifestHeader:
    """A manifest's `root` digest (None for an empty table) and build metadata."""

    root: str | None
    fields: Sequence[str]
    id_col: str
    fan_out: int
    groups: int
    largest_group: int


@dataclass(frozen=True)
class Manifest:
    """`leaves` holds each row's `id`, `leaf`, `tree`, `rank` and tree `height`; `pages` holds the inner nodes."""

    header: ManifestHeader
    leaves: DataFrame
    pages: DataFrame

    def nodes(self) -> DataFrame:
        """Return the `digest` and `children` of each distinct inner node."""
        return self.pages.select(F.inline("records")).dropDuplicates(["digest"])


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of a row's fields, each serialized as `<byte length>:<text>`, or as `-` if null."""
    values = (column(name).cast("string") for name in fields)
    serialized = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(F.concat(*(F.coalesce(text, F.lit("-")) for text in serialized)), 256)


def build_manifest(
    df: DataFrame,
    fields: Sequence[str],
    group_col: str,
    id_col: str = "doc_id",
    fan_out: int = 2,
) -> Manifest:
    """Hash the full `fields` of every row and materialize the trees in the shared folder. Other columns are ignored.

    Groups are sorted by value and leaves by id, both with nulls first. Ties on id are broken by digest, and each
    duplicate row gets its own leaf. Null and empty values have different digests. The subroot of a single-row group
    is its leaf, the root of a single-group table is its subroot, and an empty table has no root.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    key_cols = (
        column(group_col).alias("group"),
        column(id_col).alias("id"),
        leaf_digest(fields).alias("leaf"),
    )
    ordered = with_global_row_number(
        materialize(df.select(*key_cols)), "place", ["group", "id", "leaf"]
    )
    groups = materialize(
        ordered.groupBy("group").agg(
            F.min("place").alias("first"), F.count("*").alias("size")
        )
    )
    num_groups, max_group_size = groups.agg(
        F.count("*"), F.coalesce(F.max("size"), F.lit(0))
    ).first()

    # Wrap the join key in a struct to make the join null-safe.
    trees = with_global_row_number(groups, "tree", ["first"]).withColumn(
        "group", F.struct("group")
    )
    leaves = materialize(
        join_aggregates(
            ordered.withColumn("group", F.struct("group")),
            broadcast_if_small(trees),
            ["group"],
        ).select(
            "id",
            "leaf",
            F.expr("tree - 1 AS tree"),
            F.expr("place - first AS rank"),
            _tree_height(F.col("size"), fan_out),
        )
    )
    root, pages = _build_root_and_pages(leaves, num_groups, max_group_size, fan_out)
    return Manifest(
        ManifestHeader(root, list(fields), id_col, fan_out, num_groups, max_group_size),
        leaves,
        materialize(pages),
    )


def generate_proofs(manifest: Manifest, ids_df: DataFrame | None = None) -> DataFrame:
    """Return the id, `leaf`, `subroot`, `root` and `proof` of every leaf, or only of those with an id in `ids_df`.

    A proof has one segment per level, from the leaf up: `place` is the node's index among its parent's children, and
    `siblings` lists the other children from left to right. Id matching is null-safe, and unknown or duplicate ids
    add no rows.
    """
    id_col = manifest.header.id_col
    requests = manifest.leaves
    if ids_df is not None:
        requests = requests.join(
            ids_df.select(column(id_col).alias("wanted")),
            F.expr("id <=> wanted"),
            "left_semi",
        )
    return _with_proofs(manifest, requests.drop("leaf")).withColumnRenamed("id", id_col)


def verify_rows(manifest: Manifest, df: DataFrame) -> DataFrame:
    """Return each row's `generate_proofs` columns, its `folded_root`, and whether that equals the root (`verified`).

    Each row's current digest is folded with the proof of its matching leaf: the first leaf with the same digest,
    falling back to the first with the same id. An unmatched row is not verified, and its other columns are null
    except for the id and the root.
    """
    header = manifest.header
    hashed = df.select(
        column(header.id_col).alias("id"), leaf_digest(header.fields).alias("shown")
    )
    first_leaf = F.min(F.struct("tree", "rank", "height"))
    by_digest = manifest.leaves.groupBy(F.col("leaf").alias("shown")).agg(
        first_leaf.alias("equal")
    )
    by_id = manifest.leaves.groupBy(F.struct("id").alias("name")).agg(
        first_leaf.alias("namesake")
    )
    matched = join_aggregates(
        join_aggregates(hashed, by_digest, ["shown"]).withColumn(
            "name", F.struct("id")
        ),
        by_id,
        ["name"],
    )
    requests = materialize(
        matched.withColumn("own", F.coalesce("equal", "namesake")).select(
            "id", "shown", "own.*"
        )
    )
    return (
        _with_proofs(manifest, requests)
        .withColumn("folded_root", fold_proof(F.col("shown"), F.col("proof")))
        .selectExpr("* EXCEPT (shown)", "(folded_root = root) IS TRUE AS verified")
        .withColumnRenamed("id", header.id_col)
    )


def diff_against_manifest(manifest: Manifest, df: DataFrame) -> DataFrame:
    """Return the ids for which `df` differs from the manifest, with counts of rows `lost` and `gained`.

    A proof only covers a row that is present; this also detects missing rows and extra duplicates. A modified row
    counts as both lost and gained, and null is treated as a regular id. If the diff is empty and `verify_manifest`
    passes, `df` is exactly the table that the root commits to.
    """
    header = manifest.header
    hashed = df.select(column(header.id_col), leaf_digest(header.fields), F.lit(1))
    deltas = manifest.leaves.selectExpr("id", "leaf", "-1 AS surplus").union(hashed)
    mismatches = (
        deltas.groupBy("id", "leaf")
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
    )
    counts = F.expr("sum(greatest(-surplus, 0)) AS lost"), F.expr(
        "sum(greatest(surplus, 0)) AS gained"
    )
    return mismatches.groupBy(F.col("id").alias(header.id_col)).agg(*counts)


def verify_manifest(manifest: Manifest) -> bool:
    """Return whether the stored leaves reproduce the root and the pages prove each leaf. An empty manifest is valid."""
    header = manifest.header
    stored_leaves = manifest.leaves.withColumnRenamed("leaf", "listed")
    if (
        _build_root_and_pages(
            manifest.leaves, header.groups, header.largest_group, header.fan_out
        )[0]
        != header.root
    ):
        return False
    is_proven = fold_proof(F.col("listed"), F.col("proof")) == F.col("root")
    return (
        not _with_proofs(manifest, stored_leaves)
        .filter(~is_proven.eqNullSafe(True))
        .count()
    )


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof. No manifest is needed, so anyone with the root can verify a row."""

    def hash_parent(digest: Column, segment: Column) -> Column:
        return _hash_children(
            F.array_insert(segment["siblings"], segment["place"] + 1, digest)
        )

    return F.aggregate(proof, leaf, hash_parent)


def write_manifest(manifest: Manifest, path: str) -> None:
    """Publish a manifest as a folder of Parquet tables."""
    spark = manifest.leaves.sparkSession
    header_values = asdict(manifest.header) | {
        "root": F.lit(manifest.header.root).cast("string")
    }
    header = spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in header_values.items())
    )
    with published(spark, path) as staging_path:
        for name, table in {
            "header": header,
            "leaves": manifest.leaves,
            "pages": manifest.pages,
        }.items():
            table.write.parquet(f"{staging_path}/{name}")


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest written by `write_manifest`."""
    header, leaves, pages = (
        spark.read.parquet(f"{path}/{name}") for name in ("header", "leaves", "pages")
    )
    return Manifest(ManifestHeader(**header.first().asDict()), leaves, pages)


def _build_root_and_pages(
    leaves: DataFrame, num_groups: int, max_group_size: int, fan_out: int
) -> tuple[str | None, DataFrame]:
    leaf_nodes = leaves.selectExpr("tree", "height", "rank AS index", "leaf AS digest")
    subroots, lower_pages = _build_trees(leaf_nodes, max_group_size, fan_out)
    subroot_nodes = subroots.select(
        F.lit(0).alias("tree"),
        _tree_height(F.lit(num_groups), fan_out),
        F.expr("tree AS index"),
        "digest",
    )
    roots, upper_pages = _build_trees(subroot_nodes, num_groups, fan_out)
    pages = reduce(DataFrame.union, lower_pages + upper_pages).dropDuplicates(
        ["digest", "levels"]
    )
    return roots.agg(F.max("digest")).first()[0], pages


def _build_trees(
    nodes: DataFrame, max_leaves: int, fan_out: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Build trees bottom-up from leaf nodes (`tree`, `height`, `index`, `digest`) and return their roots and pages."""

    def add_level(page: Column, _: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(page["top"]), F.lit(fan_out))
        child_lists = F.transform(
            starts, lambda start: F.slice(page["top"], start, fan_out)
        )
        level = F.transform(
            child_lists,
            lambda children: F.struct(
                _hash_children(children).alias("digest"), children.alias("children")
            ),
        )
        return once(
            level,
            lambda parents: F.struct(
                parents["digest"].alias("top"),
                F.concat(parents, page["all"]).alias("all"),
            ),
        )

    pages = []
    page_width = fan_out ** _levels_per_page(fan_out)
    for tier in range(_count_tiers(max_leaves, fan_out)):
        initial_page = F.struct(
            F.col("lowest.digest").alias("top"),
            F.array().cast(_RECORDS_SCHEMA).alias("all"),
        )
        nodes = materialize(
            nodes.groupBy("tree", "height", F.expr(f"index DIV {page_width} AS page"))
            .agg(
                F.sort_array(F.collect_list(F.struct("index", "digest"))).alias(
                    "lowest"
                )
            )
            .withColumn("levels", _levels_in(tier, fan_out))
            .withColumn(
                "grown",
                F.aggregate(
                    F.array_repeat(F.lit(0), "levels"), initial_page, add_level
                ),
            )
            .selectExpr(
                "tree",
                "height",
                "page AS index",
                "grown.top[0] AS digest",
                "levels",
                "grown.all AS records",
            )
        )
        pages.append(nodes.filter("levels > 0").select("digest", "levels", "records"))
    return nodes, pages


def _with_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Replace each request's `tree`, `rank` and `height` with its `leaf`, `subroot`, `root` and `proof`."""
    header = manifest.header
    root = F.lit(header.root).cast("string")
    root_node = requests.sparkSession.range(1, numPartitions=1).select(
        F.col("id").alias("tree"),
        _tree_height(F.lit(header.groups), header.fan_out),
        root.alias("digest"),
        F.array().cast(_PATH_SCHEMA).alias("path"),
    )
    subroot_requests = requests.selectExpr(
        "0L AS tree", "tree AS rank", "height AS next_height"
    ).distinct()
    subroots = _descend_trees(
        manifest, root_node, subroot_requests, header.groups
    ).selectExpr("rank AS tree", "next_height AS height", "digest", "path")
    leaf_paths = _descend_trees(
        manifest, subroots, requests.drop("height"), header.largest_group
    )
    return leaf_paths.select(
        *requests.drop("tree", "rank", "height").columns,
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        root.alias("root"),
        F.reverse("path").alias("proof"),
    )


def _descend_trees(
    manifest: Manifest, roots: DataFrame, requests: DataFrame, max_leaves: int
) -> DataFrame:
    """Traverse from the root (`top`) to the leaf `digest` of each request (`tree`, `rank`), recording the `path`."""
    fan_out = manifest.header.fan_out
    page_width = fan_out ** _levels_per_page(fan_out)
    digits_sql = ", ".join(
        f"int(index DIV {fan_out**level} % {fan_out})"
        for level in range(_levels_per_page(fan_out))
    )

    def descend_level(state: Column, digit: Column) -> Column:
        def select_child(children: Column) -> Column:
            siblings = F.filter(children, lambda _, index: index != digit)
            segment = F.struct(digit.alias("place"), siblings.alias("siblings"))
            return F.struct(
                F.get(children, digit).alias("digest"),
                F.array_append(state["path"], segment).alias("path"),
            )

        record_index = F.array_position("addresses", state["digest"]).cast("int") - 1
        return once(F.get("children", record_index), select_child)

    pages = manifest.pages.selectExpr(
        "digest", "levels", "records.digest AS addresses", "records.children"
    )
    frontier = roots.selectExpr("*", "digest AS top", "0L AS index")
    for tier in reversed(range(_count_tiers(max_leaves, fan_out))):
        page_roots = frontier.selectExpr(
            "tree", "height", "top", "index AS page", "digest", "path"
        )
        tier_pages = join_aggregates(
            page_roots.withColumn("levels", _levels_in(tier, fan_out)),
            pages,
            ["digest", "levels"],
        )
        tier_requests = requests.withColumn(
            "index", F.expr(f"rank DIV {page_width**tier}")
        )
        if tier:
            tier_requests = tier_requests.select("tree", "index").distinct()
        traversal = F.aggregate(
            F.expr(f"reverse(slice(array({digits_sql}), 1, levels))"),
            F.struct("digest", "path"),
            descend_level,
        )
        frontier = (
            join_aggregates(
                tier_requests.withColumn("page", F.expr(f"index DIV {page_width}")),
                tier_pages,
                ["tree", "page"],
            )
            .withColumn("walk", traversal)
            .select(*tier_requests.columns, "height", "top", "walk.*")
        )
    return frontier


def _hash_children(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def _tree_height(num_leaves: Column, fan_out: int) -> Column:
    """Return the number of inner-node levels in a tree with `num_leaves` leaves."""
    widths = F.expr(
        f"array({', '.join(f'{fan_out**level}L' for level in range(63) if fan_out**level < 2**63)})"
    )
    return F.size(F.filter(widths, lambda width: width < num_leaves)).alias("height")


def _levels_per_page(fan_out: int) -> int:
    return max(1, sum(fan_out**levels <= PAGE_WIDTH for levels in range(1, PAGE_WIDTH)))


def _count_tiers(num_leaves: int, fan_out: int) -> int:
    """Return the number of pages on a root-to-leaf path in a tree with `num_leaves` leaves (at least one)."""
    page_width = fan_out ** _levels_per_page(fan_out)
    tiers = 1
    while page_width**tiers < num_leaves:
        tiers += 1
    return tiers


def _levels_in(tier: int, fan_out: int) -> Column:
    """Return how many levels a tree of a given `height` has in `tier` (counted bottom-up), or 0 if it is too short."""
    levels_per_page = _levels_per_page(fan_out)
    return F.expr(
        f"greatest(0, least({levels_per_page}, height - {tier * levels_per_page}))"
    )
