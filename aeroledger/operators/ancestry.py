"""Find the roots of a forest by pointer doubling."""

from pyspark.sql import DataFrame

from aeroledger.operators.joins import join_aggregates
from aeroledger.workspace import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node`, given acyclic (`node`, `parent`) edges.

    Each iteration replaces an unresolved node's ancestor pointer with that ancestor's own pointer, so a path of length
    n takes about log2(n) iterations.
    """
    pointers = materialize(
        edges.selectExpr("node", "parent AS root", "1L AS depth", "false AS done")
    )
    while not pointers.filter("NOT done").isEmpty():
        ancestor_pointers = pointers.selectExpr(
            "node AS root", "struct(root, depth, done) AS onward"
        )
        updated = join_aggregates(
            pointers.filter("NOT done"), ancestor_pointers, ["root"]
        ).selectExpr(
            "node",
            "ifnull(onward.root, root) AS root",
            "depth + ifnull(onward.depth, 0) AS depth",
            "ifnull(onward.done, true) AS done",
        )
        pointers = materialize(pointers.filter("done").union(updated).hint("rebalance"))
    return pointers.drop("done")
