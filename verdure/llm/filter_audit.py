"""How corpus filters interact: what each one removes at each step of every order in which they can run.

Which filters a document fails is a mask of bits, and the mask decides what happens to it at every step of
every order.  All these outcomes are the fields of one big integer per mask, 64 bits wide, so that a field
holds any number of documents.  Weighted by the documents of a mask and added up, the integers of a part of the
corpus give its counts for all steps at once.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdure.llm.common import split_words, stored
from verdure.session import ship_package

FIELD_BYTES = 8

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


@lru_cache(maxsize=4)
def packed_outcomes(filters: int) -> tuple[np.ndarray, list[int], list[int]]:
    """The filter of each step of all orders, and per mask two integers: steps that remove it, steps that come too late.

    A filter comes too late for a document that it would remove but an earlier one has removed.
    """
    orders = np.array(list(permutations(range(filters))))
    removing, late = [], []
    for mask in range(1 << filters):
        fails = (mask >> orders) & 1
        first = fails * (np.cumsum(fails, axis=1) == 1)
        for out, fields in ((removing, first), (late, fails - first)):
            out.append(int.from_bytes(fields.astype("<u8").tobytes(), "little"))
    return orders, removing, late


def unpacked(total: int, shape: tuple[int, int]) -> np.ndarray:
    """The fields of an integer, by order and step."""
    return np.frombuffer(total.to_bytes(FIELD_BYTES * shape[0] * shape[1], "little"), "<u8").astype(np.int64).reshape(shape)


def step_counts(masks: pd.DataFrame, letters: str) -> pd.DataFrame:
    """Counts of every order and step from the rows (mask, docs, good, toxic) of one part."""
    orders, removing, late = packed_outcomes(len(letters))
    total = lambda table, weights: unpacked(sum(table[m] * int(n) for m, n in zip(masks["mask"], masks[weights])), orders.shape)
    removed = total(removing, "docs")
    alone = masks.groupby("mask")["docs"].sum().reindex([1 << k for k in range(len(letters))], fill_value=0).to_numpy()
    shapley = np.array([removed[orders == k].sum() for k in range(len(letters))])
    columns = [
        masks["docs"].sum() - np.cumsum(removed, axis=1), removed, total(late, "docs"), alone[orders],
        total(removing, "good"), total(removing, "toxic"), shapley[orders],
    ]
    names = ["".join(letters[k] for k in order) for order in orders]
    steps = np.tile(np.arange(1, len(letters) + 1), len(orders))
    return pd.DataFrame({"filter_order": np.repeat(names, len(letters)), "step": steps, **{n: c.ravel() for n, c in zip(COUNTS, columns)}})


def audit(docs: DataFrame, filters: dict[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """One row per part, order of the filters and step, with the number of documents for each outcome.

    ``filters`` maps one letter to the condition under which a document fails; a null condition is a pass.  An empty
    table has no parts and gives no rows.  Every row of ``docs`` counts, repeated ones too.
    """
    ship_package(docs.sparkSession)
    letters = "".join(filters)
    mask = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(filters.values())), F.lit(0))
    masks = docs.groupBy(part.alias("part"), mask.alias("mask")).agg(
        F.count("*").alias("docs"), F.count_if(good).alias("good"), F.count_if(toxic).alias("toxic")
    )

    def steps(rows: pd.DataFrame) -> pd.DataFrame:
        return step_counts(rows, letters).assign(part=rows["part"].iloc[0])

    kinds = ", ".join(f"{name} long" for name in COUNTS)
    return masks.groupBy("part").applyInPandas(steps, f"filter_order string, step int, {kinds}, part string").select("part", "filter_order", "step", *COUNTS)


def text_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """The facts that the audit of a text corpus needs, one row per document: ``part``, ``good``, ``toxic`` and filters A to E.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over 3 % capitals A-Z.  D: holds one of
    ``#$%&*|``.  E: some document with a smaller identifier has the same text.  A null text is empty, a null part
    the empty string.  Rows without an identifier stand after all others of the same text.  Rows with the same
    identifier are no copies of each other.  Several labels of one document count as one that has any of their marks.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text")).withColumn("words", split_words(F.col("text")))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    facts = stored(
        words.select(
            "id", "part", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
            (F.size("words") < 200).alias("A"),
            (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
            (100 * capitals > 3 * F.length("text")).alias("C"),
            F.col("text").rlike("[#$%&*|]").alias("D"),
        ),
        "filter-facts",
    )
    first = facts.groupBy(F.col("digest").alias("same")).agg(F.min("id").alias("first"))
    marks = labels.groupBy(F.col(id_col).alias("labelled")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (
        facts.join(first, (F.col("digest") == F.col("same")) & F.col("id").eqNullSafe(F.col("first")), "left")
        .select("id", "part", *"ABCD", F.col("same").isNull().alias("E"))
        .join(marks, F.col("id") == F.col("labelled"), "left")
        .select("part", "good", "toxic", *"ABCDE")
    )
