"""Root resolution and connected components in a logarithmic number of materialized iterations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import Lookup
from forecourt.sources.scratch import materialize_with_metrics, release

# Hops per iteration when the lookup is broadcast, since the extra joins need no shuffle.
_BROADCAST_HOPS = 4


def resolve_roots(parent_links: DataFrame) -> DataFrame:
    """Resolve (`node`, `parent`) links to each node's `root` and its distance in `steps`.

    The links must form a forest: each node has at most one parent, roots have none, and there are
    no cycles. Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    return _resolve_root_paths(parent_links).table.drop("open")


def _resolve_root_paths(parent_links: DataFrame) -> Lookup:
    """Build a lookup of node-to-root paths. A path is `open` until it is known to end at a root."""
    paths = parent_links.selectExpr(
        "node", "parent AS root", "1 AS steps", "true AS open"
    )
    path_lookup = Lookup(paths, ["node"], open=F.count_if("open"))
    while path_lookup.totals["open"]:
        paths = path_lookup.table.filter("open")
        for _ in range(_BROADCAST_HOPS if path_lookup.is_small else 1):
            frontier = paths.selectExpr(
                "node AS start", "root AS node", "steps AS walked"
            )
            paths = path_lookup.attach(frontier, "left").selectExpr(
                "start AS node",
                "coalesce(root, node) AS root",
                "walked + coalesce(steps, 0) AS steps",
                "open IS TRUE AS open",
            )
        previous_paths = path_lookup.table
        paths = previous_paths.filter("NOT open").unionByName(paths)
        path_lookup = Lookup(paths, ["node"], open=F.count_if("open"))
        release(previous_paths)
    return path_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the (`left`, `right`) edges to `root`, the smallest node in its component.

    Roots themselves are omitted. Each iteration links every node to its smallest neighbour, if
    that is smaller than the node, and contracts the resulting trees, until no edges remain. The
    number of nodes that still have edges halves at least every two iterations.
    """
    return component_roots(edges).table.select("node", "root")


def component_roots(edges: DataFrame) -> Lookup:
    """Return the result of `connected_components` as a materialized lookup keyed by `node`."""
    contractions: list[Lookup] = []
    pending_release: list[DataFrame] = []
    while True:
        edges = edges.selectExpr(
            "greatest(left, right) AS left", "least(left, right) AS right"
        )
        edges, metrics = materialize_with_metrics(
            edges.filter("left != right").distinct(), count=F.count("*")
        )
        release(*pending_release)
        pending_release = [edges]
        if contractions and not metrics["count"]:
            break
        parent_links = edges.groupBy(F.col("left").alias("node")).agg(
            F.min("right").alias("parent")
        )
        contractions.append(_resolve_root_paths(parent_links))
        for endpoint in ("left", "right"):
            edges = contractions[-1].attach(
                edges.withColumnRenamed(endpoint, "node"), "left"
            )
            edges = edges.withColumn(endpoint, F.coalesce("root", "node")).select(
                "left", "right"
            )
    release(*pending_release)
    if len(contractions) == 1:
        return contractions[0]
    parent_links = reduce(DataFrame.union, [lookup.table for lookup in contractions])
    roots = _resolve_root_paths(parent_links.selectExpr("node", "root AS parent"))
    release(*[lookup.table for lookup in contractions])
    return roots
