"""Helpers shared by the corpus operators: words, stored intermediate tables, text batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdure.session import scratch_path

# A word is a run of characters other than space, tab, newline, vertical tab, form feed and return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"

UPPER = bytes(range(ord("A"), ord("Z") + 1))
ASCII_LOWER = bytes.maketrans(UPPER, UPPER.lower())


# Codes of bytes inside words: A-Z in lower case, white space as 0, and the byte 0 itself as 255, unused in UTF-8.
WORD_CODES = np.arange(256, dtype=np.uint8)
WORD_CODES[65:91] += 32
WORD_CODES[0] = 255
WORD_CODES[[9, 10, 11, 12, 13, 32]] = 0


def split_words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()


def stored(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared folder and read it back.

    Later steps read the files instead of repeating the work, after the loss of an
    executor too, and Spark knows the true size of the table when it picks a join.
    Spark reads up to 4,096 rows of a row group at once; for rows of a megabyte, ``group_rows`` keeps the groups short.
    """
    path = scratch_path(df.sparkSession, name)
    writer = df.write if group_rows is None else df.write.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``max_bytes`` of text each, and one row at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield start, stop
        start = stop


def crc_remainder(doc_id: Column, divisor: int) -> Column:
    """``crc32`` of the id as text modulo ``divisor``: a split that every run repeats."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % divisor


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: pa.Array, byte_codes: np.ndarray = WORD_CODES) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order (FNV-1a), and the number of words of each text.

    ``byte_codes`` gives the code of each byte of UTF-8, with 0 for what separates words.
    """
    nothing, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    lines = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_binary()), nothing), nothing, newline)
    offsets = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset : lines.offset + len(lines) + 1]
    codes = byte_codes[np.frombuffer(lines.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    inside = np.concatenate([[False], codes != 0])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    out = np.full(len(starts), 0xCBF29CE484222325, np.uint64)
    live, at = np.arange(len(starts)), starts.copy()
    while len(live):
        out[live] = (out[live] ^ codes[at]) * np.uint64(0x100000001B3)
        at += 1
        more = at < ends[live]
        live, at = live[more], at[more]
    return mixed(out), np.diff(np.searchsorted(starts, offsets - offsets[0]))


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores added until no column in ``taken`` has it."""
    while name.lower() in map(str.lower, taken):
        name += "_"
    return name
