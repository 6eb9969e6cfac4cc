"""Mix sources by temperature: small sources gain weight, within a limit on repetition.

A source's weight is its share of all tokens to the power of an exponent from 0 (all sources
equal) to 1 (as they are).  Bisection finds the exponent that meets a target entropy or a limit on
repetition.  Weights become a schedule: the documents of a source are dealt to blocks by hash,
each epoch puts the blocks in a new random order, and blocks are taken until the budget is used.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from verdure.llm.common import free_name, split_words, stored

BLOCKS = 256
MAX_REPEATS = 2.0


def bisect(too_flat: Callable[[float], bool]) -> float:
    """The smallest exponent in [0, 1] that is not too flat."""
    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def source_weights(tokens: dict, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None) -> dict:
    """Normalised weight per source; ``target_entropy`` (in nats), if given, replaces the repetition limit.

    The limit holds for the budget in which the most reduced source is used exactly once.  A target that
    lies above what equal weights reach gives equal weights, one below the entropy as it is changes nothing.
    """
    total = sum(tokens.values())
    shares = {source: count / total for source, count in tokens.items() if count}

    def weights(exponent: float) -> dict:
        powers = {source: share**exponent for source, share in shares.items()}
        norm = sum(powers.values())
        return {source: power / norm for source, power in powers.items()}

    def too_flat(exponent: float) -> bool:
        now = weights(exponent)
        if target_entropy is not None:
            return -sum(w * math.log(w) for w in now.values()) > target_entropy
        gains = [now[source] / share for source, share in shares.items()]
        return max(gains) / min(gains) > max_repeats

    return weights(bisect(too_flat)) if shares else {}


def with_blocks(docs: DataFrame, source_col: str, text_col: str, id_col: str) -> DataFrame:
    """One row per document: the input row as ``row``, its ``source`` and ``block``."""
    place = F.pmod(F.xxhash64(id_col, text_col), F.lit(BLOCKS)).cast("int")
    return docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), place.alias("block"))


def mix(
    docs: DataFrame,
    budget_tokens: float | None = None,
    max_repeats: float = MAX_REPEATS,
    target_entropy: float | None = None,
    source_col: str = "source",
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """The mixed corpus: a row per use of a document, with its own columns and ``epoch`` and ``position``.

    Tokens are words.  Without a budget, every document is used at least once.  Sorting by ``position`` (0 to 1)
    gives an order in which the weights hold all along.  Budgets are met to half a block of each source.
    A null source is a source like any other, and sources without any word are used once.  If the input has columns
    named ``epoch`` or ``position``, the new ones get a trailing underscore.

    The driver sees one number per source; the schedule has at most 256 rows per source and epoch.
    """
    spark = docs.sparkSession
    keyed = with_blocks(docs, source_col, text_col, id_col)
    words = F.size(split_words(F.col("row")[text_col]))
    blocks = stored(keyed.groupBy("source", "block").agg(F.sum(words).alias("tokens")), "blocks")
    tokens = {row["source"]: row["tokens"] for row in blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}
    weights = source_weights(tokens, max_repeats, target_entropy)
    budget = budget_tokens or max((tokens[source] / weight for source, weight in weights.items()), default=0)
    wanted = [(source, float(weights[source] * budget / count) if count else 1.0) for source, count in tokens.items()]
    repeats = spark.createDataFrame(wanted, f"wanted_source {docs.schema[source_col].dataType.simpleString()}, repeats double")

    epochs = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("repeats") - 1e-9).cast("int") - 1, F.lit(0)))
    order = W.partitionBy("source", "epoch").orderBy(F.xxhash64("block", "epoch"), "block")
    epoch_tokens = F.sum("tokens").over(W.partitionBy("source", "epoch"))
    schedule = (
        blocks.join(repeats, F.col("source").eqNullSafe(F.col("wanted_source")))
        .select("source", "block", "tokens", "repeats", F.explode(epochs).alias("epoch"))
        .withColumn("before", F.sum("tokens").over(order) - F.col("tokens"))
        .withColumn("all", epoch_tokens)
        .withColumn("done", F.col("epoch") + F.coalesce(F.try_divide(F.col("before") + F.col("tokens") / 2, F.col("all")), F.lit(0.0)))
        .where(F.col("done") < F.col("repeats") + 1e-9)
        .select(F.col("source").alias("its_source"), F.col("block").alias("its_block"), "epoch", (F.col("done") / F.col("repeats")).alias("position"))
    )
    same: Column = F.col("source").eqNullSafe(F.col("its_source")) & (F.col("block") == F.col("its_block"))
    names = [F.col(name).alias(free_name(docs.columns, name)) for name in ("epoch", "position")]
    return keyed.join(stored(schedule, "schedule"), same).select("row.*", *names)
