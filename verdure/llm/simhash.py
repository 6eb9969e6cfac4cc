"""Near duplicates by SimHash, with pigeonring filtering of candidate pairs.

Each text gets a 64-bit fingerprint: the majority of the bits of its shingles' hashes.  Two
fingerprints link if few bits differ.  To find the links without comparing all pairs, the bits
are dealt to a ring of 2t + 1 segments, where t is the allowed distance.  The pigeonring
principle says that any pair within t has a segment from which every chain of l consecutive
segments differs in at most l * t / (2t + 1) bits in all.  For chains of one and two segments
that means no difference, so two neighbouring segments serve as an exact join key; longer
chains prune the pairs that meet there before the full distance is taken.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from verdure.llm.common import lower_words, stored
from verdure.llm.components import component_labels
from verdure.session import ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
# Fingerprints that share a join key are compared in pairs up to this number, and by common neighbours beyond.
PAIRED_BUCKET = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, repeats included; 0 for a text without words.

    A text with fewer words than a shingle is one shingle itself.
    """
    words = lower_words(text)
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.dtype(">u8"), count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 15):
        block = hashes[start : start + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: the input row as ``row`` and its ``fingerprint`` as a long."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.struct("*").alias("row"), of(F.col(text_col)).alias("fingerprint"))


def ring_masks(max_distance: int) -> list[int]:
    """The 64 bits dealt to a ring of 2t + 1 segments, as masks."""
    count = 2 * max_distance + 1
    bounds = [64 * k // count for k in range(count + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]


def signed(mask: int) -> int:
    """A 64-bit mask as the long that has its bits."""
    return mask - (1 << 64) if mask >> 63 else mask


def chain_masks(max_distance: int, length: int) -> list[int]:
    """For each segment, the bits of the chain of ``length`` segments that starts there."""
    ring = ring_masks(max_distance)
    return [signed(sum(ring[(start + k) % len(ring)] for k in range(length))) for start in range(len(ring))]


def within_budgets(difference: Column, chain: Column, max_distance: int) -> Column:
    """Every chain from segment ``chain`` on keeps its share of the distance; the longest is the full check."""
    count = 2 * max_distance + 1
    checks = F.lit(True)
    for length in range(3, count + 1):
        mask = F.get(F.array(*map(F.lit, chain_masks(max_distance, length))), chain)
        checks = checks & (F.bit_count(difference.bitwiseAND(mask)) <= length * max_distance // count)
    return checks


def fingerprint_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_distance`` (0 to 2) bits.

    Fingerprints that share two neighbouring segments meet in a bucket.  Members of a small bucket
    are compared in pairs.  A large one, made by thousands of near copies, would give a
    square of pairs.  Its members instead name all values within one bit of themselves: two of
    them are within two bits exactly if they name a common value, and at most 65 can name the same one.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    if max_distance == 0:
        return fingerprints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in chain_masks(max_distance, 2)])
    keyed = fingerprints.select("fingerprint", F.posexplode(keys).alias("chain", "key"))
    buckets = stored(keyed.groupBy("chain", "key").agg(F.count("*").alias("members")).where("members > 1"), "buckets")
    members = stored(keyed.join(buckets, ["chain", "key"]), "members")

    small = members.where(F.col("members") <= PAIRED_BUCKET)
    left, right = (small.select("chain", "key", F.col("fingerprint").alias(name)) for name in "ab")
    close = within_budgets(F.col("a").bitwiseXOR(F.col("b")), F.col("chain"), max_distance)
    pairs = left.join(right, ["chain", "key"]).where((F.col("a") < F.col("b")) & close).select("a", "b")

    crowded = members.where(F.col("members") > PAIRED_BUCKET).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(signed(1 << k)) for k in range(64)])
    named = crowded.select("fingerprint", F.explode(flips).alias("flip")).withColumn("value", F.col("fingerprint").bitwiseXOR(F.col("flip")))
    centre = F.min("fingerprint") if max_distance == 2 else F.max(F.when(F.col("flip") == 0, F.col("fingerprint")))
    stars = named.groupBy("value").agg(centre.alias("a"), F.collect_list("fingerprint").alias("around"))
    spokes = stars.where(F.size("around") > 1).select("a", F.explode("around").alias("b")).where("a != b")
    return pairs.union(spokes)


def group_fingerprints(fingerprints: DataFrame, id_col: str, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The component of each distinct ``fingerprint``: columns ``fingerprint``, ``component_id``, ``keeper``.

    ``component_id`` is the smallest id in the component (null if all are null), and ``keeper`` is the
    smallest fingerprint that has this id.
    """
    distinct = stored(fingerprints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "fingerprints")
    labels = component_labels(fingerprint_links(distinct, max_distance))
    grouped = distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )
    first = F.min(F.struct(F.col("first_id").isNull().alias("missing"), "first_id", "fingerprint")).alias("first")
    leaders = grouped.groupBy("label").agg(first)
    return grouped.join(leaders, "label").select(
        "fingerprint", F.col("first.first_id").alias("component_id"), F.col("first.fingerprint").alias("keeper")
    )


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Fingerprint and component of every document, one row per input row.

    Null and empty texts have fingerprint zero and link to each other like any other texts.
    """
    slim = with_fingerprints(docs.select(id_col, "text"), "text", shingle_words)
    fingerprints = stored(slim.select(f"row.{id_col}", "fingerprint"), "document-fingerprints")
    groups = stored(group_fingerprints(fingerprints, id_col, max_distance), "groups")
    return fingerprints.join(groups, "fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The documents without near copies: of each component, the one with the smallest id stays.

    Where rows repeat that id and fingerprint, one of them stays.
    """
    marked = stored(with_fingerprints(docs, "text", shingle_words), "fingerprinted")
    keyed = marked.select(F.col("row")[id_col].alias("id"), "fingerprint")
    groups = group_fingerprints(keyed, "id", max_distance)
    keepers = groups.where("fingerprint = keeper").select("fingerprint", F.col("component_id").alias("id"))
    counted = keyed.groupBy("id", "fingerprint").agg(F.count("*").alias("copies"))
    same = lambda left, right: (left["fingerprint"] == right["fingerprint"]) & left["id"].eqNullSafe(right["id"])
    chosen = stored(counted.join(keepers, same(counted, keepers), "left_semi"), "keepers")
    kept = marked.join(
        chosen.withColumnRenamed("fingerprint", "kept_fingerprint"),
        (F.col("fingerprint") == F.col("kept_fingerprint")) & F.col("row")[id_col].eqNullSafe(F.col("id")),
    )
    single = kept.where("copies = 1").select("row.*")
    if chosen.where("copies > 1").isEmpty():
        return single
    repeated = kept.where("copies > 1").groupBy("id", "fingerprint").agg(F.first("row").alias("row"))
    return single.union(repeated.select("row.*"))
