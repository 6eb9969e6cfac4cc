"""A bigram language model with interpolated modified Kneser-Ney smoothing, for corpora of any size.

Words are 64-bit hashes.  Tasks count the bigrams of their texts and send them, packed as arrays, to
shards by the hash of the bigram, so that a frequent word or pair is spread like any other.  Each
shard is merged and written as sorted arrays to a shared folder.  Workers that score texts map these files
into memory: they read only the parts they look up, and share them on one machine.

Smoothing follows Chen and Goodman (1999): discounts for counts of one, two and more come from the
counts of counts, the lower order uses the number of distinct predecessors of a word, and the lowest
level is uniform over the known words and one unknown word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.llm.common import mixed, text_slices, word_hashes
from verdure.session import scratch_path, ship_package

SLICE_BYTES = 4 << 20
# A task sends its bigrams whenever it holds this many tokens, which bounds its memory.
HELD_TOKENS = 3_000_000

# Tokens before and after each text.
START, END = np.uint64(1), np.uint64(2)

STATS = ["uses", "one", "two", "three", "four", "more", "before"]


def token_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token with its predecessor, and where the tokens of each text start; every text ends with ``END``."""
    words, counts = word_hashes(texts)
    firsts = np.cumsum(counts + 1) - counts - 1
    tokens = np.full(len(words) + len(counts), END)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts)] = words
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[firsts] = START
    return before, tokens, firsts


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shards are equal ranges of keys, so their sorted arrays follow each other."""
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their rows of ``values``."""
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.array([], np.int64)
    return keys[first], np.add.reduceat(values, first, axis=0, dtype=np.int64) if len(keys) else values


def packed_pairs(before: np.ndarray, tokens: np.ndarray, shards: int) -> Iterator[tuple]:
    """Count pairs and pack them by shard; pairs with the same last token store it once."""
    keys, first, counts = np.unique(pair_keys(before, tokens), return_index=True, return_counts=True)
    before, tokens, shard = before[first], tokens[first], shard_of(keys, shards)
    order = np.lexsort((tokens, shard))
    before, tokens, counts, shard = before[order], tokens[order], counts[order].astype(np.uint32), shard[order]
    bounds = np.searchsorted(shard, np.arange(shards + 1))
    for number in np.flatnonzero(np.diff(bounds)):
        own = slice(bounds[number], bounds[number + 1])
        words, runs = np.unique(tokens[own], return_counts=True)
        yield int(number), words.tobytes(), runs.astype(np.uint32).tobytes(), before[own].tobytes(), counts[own].tobytes()


def joined(blobs: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), kind)


def save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array under its final name in one step, so that a repeated task does no harm."""
    os.makedirs(folder, exist_ok=True)
    part = f"{folder}/.{name}-{os.getpid()}-{os.urandom(4).hex()}.npy"
    np.save(part, values)
    os.replace(part, f"{folder}/{name}.npy")


def mounted(path: str) -> str:
    """The path of a shared folder as the machines' file system knows it."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme != "file":
        raise ValueError(f"the model needs a shared folder that all machines mount, not {path}")
    return "/" + (rest if colon else path).lstrip("/")


@dataclass(frozen=True)
class Summary:
    """Where a model lies and the figures that its probabilities share."""

    folder: str
    shards: int
    tokens: int
    words: int
    pairs: int
    discounts: tuple[float, float, float]
    lower_discounts: tuple[float, float, float]
    lower_rest: float


def discounts(n: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from the numbers of items counted once to four times.

    Small or odd samples can leave a number at zero or a discount out of range; 0.5, 1 and 1.5 then stand in.
    """
    if min(n) > 0:
        y = n[0] / (n[0] + 2 * n[1])
        found = tuple(k + 1 - (k + 2) * y * n[k + 1] / n[k] for k in range(3))
        if all(0 <= d <= k + 1 for k, d in enumerate(found)):
            return found
    return 0.5, 1.0, 1.5


def train(docs: DataFrame, text_col: str = "text") -> Summary:
    """Count the bigrams of all texts and write the model to the session's shared folder.

    Null and empty texts count as texts without words.  The number of shards is the session's
    number of shuffle partitions.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = mounted(scratch_path(spark, "bigrams"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("shard", pa.int32()), *[(name, pa.binary()) for name in ("words", "runs", "previous", "counts")]])
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def packed() -> Iterator[pa.RecordBatch]:
            for row in packed_pairs(*map(np.concatenate, zip(*held)), shards) if held else ():
                yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, kinds)], schema=kinds)
            held.clear()

        for batch in batches:
            texts = batch.column(0)
            for start, stop in text_slices(texts, SLICE_BYTES):
                held.append(token_pairs(texts.slice(start, stop - start))[:2])
                if sum(len(tokens) for _, tokens in held) >= HELD_TOKENS:
                    yield from packed()
        yield from packed()

    def merge_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        number = rows["shard"].iloc[0]
        tokens = np.repeat(joined(rows["words"], np.uint64), joined(rows["runs"], np.uint32))
        before, counts = joined(rows["previous"], np.uint64), joined(rows["counts"], np.uint32)
        keys, first, where = np.unique(pair_keys(before, tokens), return_index=True, return_inverse=True)
        counts = np.bincount(where, counts, len(keys)).astype(np.int64)
        before, tokens = before[first], tokens[first]
        save(folder, f"pairs-{number}", keys)
        save(folder, f"counts-{number}", counts.astype(np.min_scalar_type(counts.max())))
        uses = np.stack([counts, *[counts == k for k in (1, 2, 3, 4)], counts > 4, np.zeros_like(counts)], axis=1)
        successor = np.zeros_like(uses)
        successor[:, -1] = 1
        words, stats = sums(np.concatenate([before, tokens]), np.concatenate([uses, successor]))
        bounds = np.searchsorted(shard_of(words, shards), np.arange(shards + 1))
        parts = [(k, words[a:b].tobytes(), stats[a:b].T.tobytes()) for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
        return pd.DataFrame(parts, columns=["shard", "words", "stats"])

    def merge_words(rows: pd.DataFrame) -> pd.DataFrame:
        number = rows["shard"].iloc[0]
        stats = np.concatenate([np.frombuffer(blob, np.int64).reshape(len(STATS), -1).T for blob in rows["stats"]])
        words, stats = sums(joined(rows["words"], np.uint64), stats)
        save(folder, f"words-{number}", words)
        save(folder, f"stats-{number}", stats)
        before = stats[:, STATS.index("before")]
        totals = [stats[:, k].sum() for k in range(len(STATS))] + [(before == k).sum() for k in (1, 2, 3, 4)] + [(before > 0).sum()]
        return pd.DataFrame([totals], columns=total_names)

    total_names = [*STATS, "b1", "b2", "b3", "b4", "words"]
    pairs = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "shard int, words binary, runs binary, previous binary, counts binary")
    words = pairs.groupBy("shard").applyInPandas(merge_pairs, "shard int, words binary, stats binary")
    totals = words.groupBy("shard").applyInPandas(merge_words, ", ".join(f"{name} long" for name in total_names))
    t = {name: value or 0 for name, value in totals.agg(*[F.sum(name).alias(name) for name in total_names]).first().asDict().items()}
    lower = discounts([t["b1"], t["b2"], t["b3"], t["b4"]])
    rest = lower[0] * t["b1"] + lower[1] * t["b2"] + lower[2] * (t["words"] - t["b1"] - t["b2"])
    return Summary(
        folder, shards, t["uses"], t["words"], t["before"], discounts([t["one"], t["two"], t["three"], t["four"]]), lower,
        rest / t["before"] if t["before"] else 1.0,
    )


def discounted(counts: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.array([0.0, *by])[np.minimum(counts, 3)], 0)


class Model:
    """The files of a model, mapped into memory when first needed."""

    def __init__(self, summary: Summary):
        self.summary = summary
        self.load = lru_cache(maxsize=None)(self._load)

    def _load(self, kind: str, shard: int) -> np.ndarray | None:
        path = f"{self.summary.folder}/{kind}-{shard}.npy"
        return np.load(path, mmap_mode="r") if os.path.exists(path) else None

    def look_up(self, queries: np.ndarray, keys: str, values: str, width: tuple = ()) -> np.ndarray:
        """The values of the keys, zero where there are none; queries are sorted, so files are read in order."""
        distinct, where = np.unique(queries, return_inverse=True)
        out = np.zeros((len(distinct), *width), np.int64)
        bounds = np.searchsorted(shard_of(distinct, self.summary.shards), np.arange(self.summary.shards + 1))
        for shard in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[shard], bounds[shard + 1])
            if (stored := self.load(keys, shard)) is not None:
                at = np.minimum(np.searchsorted(stored, distinct[own]), len(stored) - 1)
                hit = stored[at] == distinct[own]
                out[own][hit] = self.load(values, shard)[at[hit]]
        return out[where]

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, log10 probability by word frequency and by the model."""
        s = self.summary
        before, tokens, firsts = token_pairs(texts)
        stats = self.look_up(np.concatenate([tokens, [START]]), "words", "stats", (len(STATS),))
        context = np.empty_like(stats[:-1])
        context[1:] = stats[:-2]
        context[firsts] = stats[-1]
        stats = np.where((tokens == END)[:, None], 0, stats[:-1]) + (tokens == END)[:, None] * self.end_stats(stats)
        counts = stats[:, 0]
        base = np.log10((counts + 0.5) / (s.tokens + 0.5 * (s.words + 1)))
        lower = discounted(stats[:, -1], s.lower_discounts) / max(s.pairs, 1) + s.lower_rest / (s.words + 1)
        pairs = discounted(self.look_up(pair_keys(before, tokens), "pairs", "counts"), s.discounts)
        rest = context[:, 1] * s.discounts[0] + context[:, 2] * s.discounts[1] + context[:, 3:6].sum(axis=1) * s.discounts[2]
        seen = np.maximum(context[:, 0], 1)
        full = np.where(context[:, 0] > 0, (pairs + rest * lower) / seen, lower)
        return {
            "n_tokens": np.diff(np.append(firsts, len(tokens))),
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), firsts),
            "base_score": np.add.reduceat(base, firsts),
            "score": np.add.reduceat(np.log10(full), firsts),
        }

    def end_stats(self, stats: np.ndarray) -> np.ndarray:
        """``END`` is as frequent as ``START``, and has the predecessors stored for it."""
        end = self.look_up(np.array([END]), "words", "stats", (len(STATS),))[0]
        end[0] = stats[-1, 0]
        return end


@lru_cache(maxsize=2)
def opened(summary: Summary) -> Model:
    """One open model per worker process."""
    return Model(summary)


def with_scores(docs: DataFrame, summary: Summary, text_col: str = "text") -> DataFrame:
    """One row per document: the input row as ``row``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Scores are log10 probabilities of the whole text with its end; perplexity is 10 ** (-score / n_tokens).
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def scores(texts: pa.Array) -> pa.Array:
        parts = [opened(summary).score(texts.slice(a, b - a)) for a, b in text_slices(texts, SLICE_BYTES)]
        names = ["n_tokens", "n_known", "base_score", "score"]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([part[name] for part in parts])) for name in names], names)

    return docs.select(F.struct("*").alias("row"), scores(F.col(text_col).cast("string")).alias("found")).select("row", "found.*")
