"""Graph algorithms over links between adverts, with an iteration count logarithmic in the path length.

Every iteration is written to the shared checkpoint directory, so losing an executor only costs part of one iteration.
Joins read those tables directly, which lets adaptive query execution (AQE) split the skewed partitions of high-degree
nodes. Each table is released as soon as the next is materialized, so a call leaves only the table backing its result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from forecourt.scratch import materialize, materialize_and_count, release
from forecourt.sources.literals import create_empty_df

JUMPS_PER_PASS = 3


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` with a ``parent``. Both are null if its path enters a cycle.

    A root is a node with no row in ``parents``, and depth is measured in edges. Uses pointer jumping: each node
    repeatedly replaces its ancestor pointer with that ancestor's own pointer. A path to a root has nodes at every
    intermediate depth, so once an iteration resolves no new nodes, the remaining ones can only lead into cycles.
    """
    return _resolve_pointers(parents).selectExpr(
        "node", "if(rooted, ancestor, NULL) AS root", "if(rooted, depth, NULL) AS depth"
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its component's minimum node as ``root``.

    The roots themselves are omitted. Each iteration attaches every node to its smallest neighbour and contracts the
    resulting trees to their roots. Every node merges within two iterations, so the node count halves at least as often.
    """
    labels = create_empty_df(input_edges.sparkSession, "node bigint, root bigint")
    edges, edge_count = _materialize_edges(input_edges)
    forests = []
    while edge_count:
        forests.append(
            _resolve_pointers(
                edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("parent"))
            )
        )
        roots = forests[-1].selectExpr("node", "ancestor AS root")
        labels = _replace_with_roots(labels, "root", roots).unionByName(roots)
        contracted, edge_count = _materialize_edges(
            _replace_with_roots(_replace_with_roots(edges, "a", roots), "b", roots)
        )
        release(edges)
        edges = contracted
    components = materialize(labels.select("node", "root"))
    release(edges, *forests)
    return components


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    return materialize_and_count(
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _resolve_pointers(parents: DataFrame) -> DataFrame:
    """Run pointer jumping to convergence and return the scratch table of each node's final pointer."""
    pointers = parents.selectExpr(
        "node", "parent AS ancestor", "1L AS depth", "false AS rooted"
    )
    prev_unresolved_count = None
    while True:
        next_pointers, unresolved_count = materialize_and_count(
            _jump_pointers(pointers), ~col("rooted")
        )
        release(pointers)
        if unresolved_count in (0, prev_unresolved_count):
            return next_pointers
        pointers = next_pointers
        prev_unresolved_count = unresolved_count


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    ancestor_pointers = pointers.selectExpr(
        "node AS ancestor", "struct(ancestor, depth, rooted) AS next"
    )
    unresolved = pointers.where("NOT rooted")
    for _ in range(JUMPS_PER_PASS):
        unresolved = unresolved.join(ancestor_pointers, "ancestor", "left").selectExpr(
            "node",
            "coalesce(next.ancestor, ancestor) AS ancestor",
            "depth + coalesce(next.depth, 0) AS depth",
            "coalesce(next.rooted, true) AS rooted",
        )
    return unresolved.unionByName(pointers.where("rooted"))


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    root_mapping = roots.select(col("node").alias(column), col("root").alias("moved"))
    return (
        df.join(root_mapping, column, "left")
        .withColumn(column, coalesce("moved", column))
        .drop("moved")
    )
