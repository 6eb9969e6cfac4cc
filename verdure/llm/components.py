"""Connected components of a link table, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.llm.common import stored


def component_labels(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns ``a``, ``b``) by component: columns ``node``, ``label``.

    Each round gives every node a random priority and merges it into its best neighbour if that
    one ranks higher.  A constant share of the nodes disappears per round, in long chains and in
    stars alike, so the number of rounds grows with the logarithm of the largest component.  The
    loop ends when no link is left.  Every round is stored in the shared folder.  Links of a node
    to itself and repeated links do no harm; an empty table gives an empty result.
    """
    edges = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        rank = lambda c, salt=turn: F.struct(F.xxhash64(F.col(c), F.lit(salt)).alias("priority"), F.col(c).alias("node"))
        both = edges.select("a", "b").union(edges.select("b", "a"))
        best = both.groupBy("a").agg(F.min(rank("b")).alias("best"))
        parents = stored(best.select(F.col("a").alias("node"), F.least(rank("a"), "best")["node"].alias("parent")), "parents")
        above = lambda c: parents.select(F.col("node").alias(c), F.col("parent").alias(f"new_{c}"))
        labels = stored(
            labels.join(above("label"), "label", "left").select("node", F.coalesce("new_label", "label").alias("label")), "labels"
        )
        moved = edges.join(above("a"), "a").join(above("b"), "b")
        edges = stored(
            moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).where("a < b").distinct(), "links"
        )
        turn += 1
    return labels
