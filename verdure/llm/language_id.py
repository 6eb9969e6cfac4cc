"""Language identification by cross-parsing with suffix automata.

A text is cut from left to right into the longest phrases that occur in a language's sample text.
In its own language a text needs few phrases, in any other many more, and the language with the
fewest phrases for the length of the text wins.  The suffix automaton of a sample follows all of
the sample's substrings at once, so one transition per character finds where a phrase ends.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdure.llm.common import text_slices
from verdure.session import ship_package

# Bytes of sample text per language.
SAMPLE_BYTES = 60_000
# Long texts are parsed in stretches of this many bytes side by side; a phrase ends where a stretch does.
STRETCH = 2048
SLICE_BYTES = 4 << 20

# Letters keep their bytes; every other ASCII character is a space.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[:128] = [c if chr(c).isalpha() else 32 for c in range(128)]


def plain(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in lower case with single spaces between words, and the length of each."""
    coded = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([0, *map(len, coded)])
    codes = PLAIN[np.frombuffer(b"".join(coded), np.uint8)]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    kept = np.concatenate([[0], np.cumsum(keep)])[ends]
    return codes[keep], np.diff(kept)


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions of the states that recognise exactly the substrings of ``sample``; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in sample:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            target = moves[at][c]
            if length[at] + 1 < length[target]:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(c) == target:
                    moves[at][c] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return moves


class CrossParser:
    """Counts the phrases that texts need in each language."""

    def __init__(self, samples: dict[str, bytes]):
        self.names = sorted(samples)
        used = sorted(set(b"".join(samples.values())))
        self.width = len(used) + 1
        self.codes = np.zeros(256, np.int32)
        self.codes[used] = np.arange(1, self.width)
        tables, self.roots, size = [], [], 0
        for name in self.names:
            moves = suffix_automaton(samples[name])
            table = np.full((len(moves), self.width), -1, np.int32)
            for state, own in enumerate(moves):
                for c, target in own.items():
                    table[state, self.codes[c]] = target
            # Where a phrase ends, the next one starts with the same character; ~x marks such a move to x.
            start = np.maximum(table[0], 0)
            table = np.where(table >= 0, (table + size) * self.width, ~((start + size) * self.width))
            self.roots.append(size * self.width)
            tables.append(table.astype(np.int32))
            size += len(moves)
        self.table = np.concatenate(tables).ravel() if tables else np.array([], np.int32)
        self.bits = np.array([math.log2(len(samples[name]) + 2) for name in self.names])

    def phrases(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Number of phrases per text and language."""
        first = np.cumsum(lengths) - lengths
        stretches = -(-lengths // STRETCH)
        owner = np.repeat(np.arange(len(lengths)), stretches)
        place = (np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)) * STRETCH
        size = np.minimum(lengths[owner] - place, STRETCH)
        order = np.argsort(-size, kind="stable")
        owner, start, size = owner[order], (first[owner] + place)[order], size[order]
        codes = self.codes[codes]
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(owner), axis=1)
        ended = np.ones(state.shape, np.int32)
        active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
        for step, n in enumerate(active):
            move = self.table[state[:, :n] + codes[start[:n] + step]]
            over = move >> 31
            ended[:, :n] -= over
            state[:, :n] = move ^ over
        return np.stack([np.bincount(owner, row, len(lengths)) for row in ended], axis=1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and lead over the next best one (0 to 1) of each text."""
        if not self.names:
            return ["und"] * len(texts), np.zeros(len(texts))
        codes, lengths = plain(texts)
        cost = self.phrases(codes, lengths) * self.bits / np.maximum(lengths, 1)[:, None]
        best = cost.argmin(axis=1)
        ranked = np.sort(cost, axis=1)
        lead = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if len(self.names) > 1 else np.ones(len(texts))
        has_letter = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        return [self.names[b] if ok else "und" for b, ok in zip(best, has_letter)], np.where(has_letter, lead, 0.0)


@lru_cache(maxsize=2)
def parser(samples: Broadcast) -> CrossParser:
    """One set of automata per worker process."""
    return CrossParser(samples.value)


def sample_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", sample_bytes: int = SAMPLE_BYTES) -> dict[str, bytes]:
    """About ``sample_bytes`` of text per language, chosen by a hash of the text.

    The samples are the model.  Texts longer than a quarter of a sample take part as passages, each drawn on its own.
    Copies count once, and a language with less text than a sample is taken whole; rows without a language or a
    text teach nothing.
    """
    # A character has at most 4 bytes, so that a passage stays within a quarter of a sample.
    passages = F.when(F.octet_length(text_col) <= sample_bytes // 4, F.array(text_col)).otherwise(
        F.regexp_extract_all(text_col, F.lit(f"(?s).{{1,{max(sample_bytes // 16, 1)}}}"), F.lit(0))
    )
    usable = docs.where(F.col(lang_col).isNotNull() & (F.octet_length(text_col) > 0)).select(F.col(lang_col).alias("lang"), F.explode(passages).alias("text"))
    # Level n holds the draws of n binary digits, about half of all text in the highest; low levels are taken until they suffice.
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    usable = usable.select("lang", "text", draw.alias("draw"), F.length(F.bin(draw)).alias("level"))
    distinct = usable.select("lang", "level", F.xxhash64("text").alias("hash"), F.octet_length("text").alias("size")).distinct()
    below = F.sum("size").over(Window.partitionBy("lang").orderBy("level").rowsBetween(Window.unboundedPreceding, -1))
    levels = distinct.groupBy("lang", "level").agg(F.sum("size").alias("size")).withColumn("below", F.coalesce(below, F.lit(0)))
    needed = levels.where(F.col("below") < 2 * sample_bytes).select("lang", "level")
    chosen = usable.join(F.broadcast(needed), ["lang", "level"]).select("lang", "text", "draw")
    samples = defaultdict(bytes)
    for row in sorted(chosen.distinct().collect(), key=lambda row: (row["lang"], row["draw"], row["text"])):
        if len(samples[row["lang"]]) < sample_bytes:
            samples[row["lang"]] += plain([row["text"]])[0].tobytes() + b" "
    return dict(samples)


def with_language(docs: DataFrame, samples: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """One row per document: the input row as ``row``, ``lang_pred`` and ``score``.

    ``lang_pred`` is ``und`` and the score 0 for a text that is null or has no letter.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        parts = [parser(shared).predict(texts.slice(a, b - a).to_pylist()) for a, b in text_slices(texts, SLICE_BYTES)]
        names = pa.array([name for own, _ in parts for name in own], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate([lead for _, lead in parts]))], ["lang_pred", "score"])

    return docs.select(F.struct("*").alias("row"), predict(F.col(text_col).cast("string")).alias("found")).select("row", "found.*")
