"""Alignment of two tokenizers over a corpus: which tokens of one cover the same text as which of the other.

Both tokenizers cut the same bytes.  Where their cuts meet, a group of tokens ends, and within a
group tokens overlap in a chain.  Every token points to the token that overlaps it and reaches
farthest right; doubling these pointers leads each token to the last one of its group, which names
the group.  A pair of token ids that often overlap corresponds, which helps to carry embeddings or
token statistics from one vocabulary to the other.

Texts are taken apart before single spaces between two letters.  Both kinds of tokenizer always start
a token there, so each distinct piece of a slice of texts is encoded and aligned once.  The links of these
pieces are stored with the numbers of the pieces that make up each text, so that counts over the whole corpus
reach the texts without a second encoding.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.llm.common import mixed, stored, text_slices
from verdure.llm.language_model import mounted, save, shard_of, sums
from verdure.session import scratch_path, ship_package

SLICE_BYTES = 1 << 21
# Stored slices that are written and read at once; each takes a few times its bytes of text.
GROUP_SLICES = 2
PIECES = re.compile(r"(?= [A-Za-z])(?<=[A-Za-z])")
# Pairs of token ids in one file of the table that workers map into memory.
SHARD_PAIRS = 4_000_000

FOUND = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def byte_of_character() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


# Where byte-level vocabularies of this kind start a new word.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level(path: str):
    """An encoder for a byte-level vocabulary in a file of the ``tokenizers`` library, and the bytes of its tokens.

    ``tiktoken`` encodes short pieces several times faster than that library.  It merges in the order of the
    ids, so it gives the same tokens where ids follow the order of the merges, and other files are refused.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    model, byte = parts["model"], byte_of_character()
    merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    if parts["pre_tokenizer"].get("type") != "ByteLevel" or parts.get("normalizer") or merged != sorted(merged):
        raise ValueError(f"{path} is not a byte-level vocabulary with ids in the order of its merges")
    special = {token["id"] for token in parts["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items() if i not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}), tokens


def terminals(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last token of each token's group, as its position in ``ends_b``.

    The arguments are the sorted byte offsets where the tokens of two divisions of one text end.
    """
    count = len(ends_a)
    over_b, over_a = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    own = np.arange(count, count + len(ends_b))
    farthest = np.concatenate([count + over_b, np.where(ends_a[over_a] > ends_b, over_a, own)]) if count else own
    while not np.array_equal(further := farthest[farthest], farthest):
        farthest = further
    return farthest[:count] - count, farthest[count:] - count


@dataclass
class Aligned:
    """Distinct pieces with their numbers of tokens, groups and links, their groups as text, and all links."""

    fine: np.ndarray
    counts: np.ndarray
    groups: list[bytes]
    links: np.ndarray
    piece_of_link: np.ndarray


class Aligner:
    """A byte-level vocabulary (A) beside a ``sentencepiece`` model (B)."""

    def __init__(self, path_a: str, path_b: str):
        import sentencepiece

        self.a, self.bytes_a = byte_level(path_a)
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.sizes_a, self.sizes_b = (np.array([len(token) for token in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        size = len(str(max(len(self.bytes_a), len(self.bytes_b))))
        digits = np.array([str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))], f"S{size + 1}")
        self.digits = digits.view(np.uint8).reshape(len(digits), size + 1)

    def align(self, pieces: list[str]) -> Aligned:
        """Encode and align pieces that start with a space, which B adds by itself."""
        ids_a = list(map(self.a.encode_ordinary, pieces))
        ids_b = self.b.encode([piece[1:] for piece in pieces], num_threads=1)
        text = lambda ids, tokens: b"".join(map(tokens.__getitem__, ids))
        fine = np.array([text(a, self.bytes_a) == p.encode() == text(b, self.bytes_b) for p, a, b in zip(pieces, ids_a, ids_b)], bool)
        flat = lambda lists: (
            np.array([i for ids, ok in zip(lists, fine) if ok for i in ids], np.int64),
            np.repeat(np.arange(len(pieces)), [len(ids) if ok else 0 for ids, ok in zip(lists, fine)]),
        )
        (a, piece_a), (b, piece_b) = flat(ids_a), flat(ids_b)
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        group_a, group_b = terminals(ends_a, ends_b)
        # Between two neighbouring cuts lies the overlap of exactly one token of A and one of B.
        cuts = np.union1d(ends_a, ends_b)
        link_a, link_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        count = lambda where: np.bincount(where, minlength=len(pieces))
        last = group_b == np.arange(len(b))
        counts = np.stack([count(piece_a), count(piece_b), count(piece_b[last]), count(piece_b[link_b])], axis=1)
        links = (a[link_a].astype(np.uint64) << np.uint64(32)) | b[link_b].astype(np.uint64)
        return Aligned(fine, counts, self.as_text(a, b, group_a, group_b, piece_b, fine), links, piece_b[link_b])

    def as_text(self, a, b, group_a, group_b, piece_b, fine) -> list[bytes]:
        """The groups of each piece as ``a1,a2|b1;a3|b2,b3``."""
        rows = np.empty((len(a) + len(b), self.digits.shape[1]), np.uint8)
        next_in = lambda groups: np.append(groups[1:] == groups[:-1], False)[: len(groups)]
        ends = np.where(np.append(piece_b[1:] != piece_b[:-1], True)[: len(b)], ord("\n"), ord(";"))
        for ids, groups, before, after in (
            (a, group_a, np.searchsorted(group_b, group_a), np.full(len(a), ord("|"))),
            (b, group_b, np.searchsorted(group_a, group_b, "right"), ends),
        ):
            at = np.arange(len(ids)) + before
            rows[at] = self.digits[ids]
            rows[at, -1] = np.where(next_in(groups), ord(","), after)
        lines = iter(rows.tobytes().translate(None, b"\0").split(b"\n"))
        return [next(lines) if ok else b"" for ok in fine]


@lru_cache(maxsize=2)
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner per worker process and pair of files."""
    return Aligner(path_a, path_b)


def distinct_pieces(texts: list[str | None]) -> tuple[list[str], list[np.ndarray]]:
    """The distinct pieces of all texts, and the numbers of each text's pieces in order; empty texts have none."""
    known: dict[str, int] = {}
    own = [[known.setdefault(piece, len(known)) for piece in PIECES.split(f" {text}")] if text else [] for text in texts]
    return list(known), [np.array(numbers, np.int64) for numbers in own]


def align_texts(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text", hashed: bool = False) -> DataFrame:
    """Encode and align all texts: one stored row for each slice of them.

    ``docs`` lists the slice's documents with their figures, ``pieces`` the numbers of their pieces one text after the
    other, ``links`` the linked ids of all pieces, and ``sizes`` how many links each piece has.
    """
    ship_package(docs.sparkSession)
    figures = [(name, pa.int64()) for name in FOUND[:4]]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for start, stop in text_slices(texts, SLICE_BYTES):
                pieces, own = distinct_pieces(texts.slice(start, stop - start).to_pylist())
                found = aligner(path_a, path_b).align(pieces)
                own = [numbers if found.fine[numbers].all() else numbers[:0] for numbers in own]
                counts = np.array([found.counts[numbers].sum(axis=0) for numbers in own], np.int64).reshape(-1, len(figures))
                lists = pa.array([listed([found.groups[i] for i in numbers], hashed) for numbers in own], pa.string())
                rows = pa.StructArray.from_arrays(
                    [ids.slice(start, stop - start), *map(pa.array, counts.T.copy()), pa.array(list(map(len, own)), pa.int64()), lists],
                    ["id", *FOUND[:4], "n_pieces", "groups"])
                packed = (np.concatenate(own).astype(np.uint32), found.links, np.bincount(found.piece_of_link, minlength=len(pieces)).astype(np.uint32))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, len(rows)], rows), *(pa.array([x.tobytes()], pa.binary()) for x in packed)],
                    ["docs", "pieces", "links", "sizes"])
        # Workers live on for later stages, which need none of this.
        aligner.cache_clear()
        pa.default_memory_pool().release_unused()

    kind = docs.schema[id_col].dataType.simpleString()
    doc = ", ".join([f"id: {kind}", *(f"{name}: long" for name in [*FOUND[:4], "n_pieces"]), "groups: string"])
    slices = docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(align, f"docs array<struct<{doc}>>, pieces binary, links binary, sizes binary")
    return stored(slices, "aligned-texts", group_rows=GROUP_SLICES)


def listed(groups: list[bytes], hashed: bool) -> str:
    """The groups of a text's pieces as one list, or the list's SHA-256."""
    joined = b";".join(groups)
    return hashlib.sha256(joined).hexdigest() if hashed and groups else joined.decode()


def unpacked(pieces: pa.Scalar, links: pa.Scalar, sizes: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The arrays of a stored slice, without copies: piece numbers, linked ids, and where the links of each piece start and end."""
    array = lambda blob, kind: np.frombuffer(blob.as_buffer(), kind)
    return array(pieces, np.uint32), array(links, np.uint64), np.append(0, np.cumsum(array(sizes, np.uint32), dtype=np.int64))


@dataclass(frozen=True)
class PairTable:
    """Where the counts of id pairs lie: files that workers map into memory."""

    folder: str
    shards: int


def count_pairs(slices: DataFrame) -> DataFrame:
    """How often each token of A overlaps each token of B in aligned texts: (a, b, links, best).

    ``best`` marks the most frequent partners of an id of B, ties included.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in zip(*batch.columns)):
            pieces, links, bounds = unpacked(*row)
            uses = np.bincount(pieces, minlength=len(bounds) - 1)
            keys, totals = sums(links, np.repeat(uses, np.diff(bounds)))
            a, b = (keys >> np.uint64(32)).astype(np.int32), (keys & np.uint64(0xFFFFFFFF)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(totals.astype(np.int64))], ["a", "b", "links"])

    parts = slices.select("pieces", "links", "sizes").mapInArrow(count, "a int, b int, links long")
    pairs = stored(parts.where("links > 0").groupBy("a", "b").agg(F.sum("links").alias("links")), "token-pairs")
    # One row for each id of B, so the vocabulary bounds the size of this side.
    most = F.broadcast(pairs.groupBy("b").agg(F.max("links").alias("most")))
    return pairs.join(most, "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("best"))


def write_pairs(pairs: DataFrame) -> PairTable:
    """Write counted pairs to the session's shared folder as sorted arrays."""
    spark = pairs.sparkSession
    folder = mounted(scratch_path(spark, "token-pair-arrays"))
    shards = max(1, -(-pairs.count() // SHARD_PAIRS))

    def numbered(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(shard_of(pair_keys(a, b), shards).astype(np.int32))

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        keys, order = np.unique(pair_keys(rows["a"], rows["b"]), return_index=True)
        number = int(rows["shard"].iloc[0])
        save(folder, f"pairs-{number}", keys)
        save(folder, f"links-{number}", rows["links"].to_numpy()[order])
        save(folder, f"best-{number}", rows["best"].to_numpy()[order])
        return pd.DataFrame({"pairs": [len(keys)]})

    rows = pairs.withColumn("shard", F.pandas_udf(numbered, "int")("a", "b"))
    rows.groupBy("shard").applyInPandas(write, "pairs long").agg(F.sum("pairs")).collect()
    return PairTable(folder, shards)


def pair_keys(a: pd.Series, b: pd.Series) -> np.ndarray:
    return mixed((a.to_numpy().astype(np.uint64) << np.uint64(32)) | b.to_numpy().astype(np.uint64))


@lru_cache(maxsize=64)
def mapped(folder: str, name: str) -> np.ndarray:
    return np.load(f"{folder}/{name}.npy", mmap_mode="r")


def look_up(links: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """The count of each link's pair and whether it is a best one; pairs that were not counted have zero."""
    distinct, where = np.unique(mixed(links), return_inverse=True)
    counts, best = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), bool)
    bounds = np.searchsorted(shard_of(distinct, table.shards), np.arange(table.shards + 1))
    for shard in np.flatnonzero(np.diff(bounds)):
        if not os.path.exists(f"{table.folder}/pairs-{shard}.npy"):
            continue
        own = slice(bounds[shard], bounds[shard + 1])
        keys = mapped(table.folder, f"pairs-{shard}")
        at = np.minimum(np.searchsorted(keys, distinct[own]), len(keys) - 1)
        hit = keys[at] == distinct[own]
        counts[own], best[own] = mapped(table.folder, f"links-{shard}")[at] * hit, mapped(table.folder, f"best-{shard}")[at] & hit
    return counts[where], best[where]


def with_counts(slices: DataFrame, table: PairTable) -> DataFrame:
    """One row per document of the aligned texts: its ``id`` and the figures of its alignment.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` groups, ``n_links`` overlapping pairs of tokens, ``n_best`` those
    whose ids are best partners in ``table``; ``count_sum`` adds up the table's counts over all links.  ``groups``
    lists the ids of all groups as ``a1,a2|b1;a3|b2,b3``, or is the SHA-256 of that list, which spares moving
    lists that are longer than their texts.  Texts that are null or empty, or that a tokenizer alters, have zeros
    and an empty string.  Repeated rows are aligned alike; texts of any length are aligned whole.
    """

    @F.arrow_udf("array<struct<n_best: long, count_sum: long>>")
    def count(per_doc: pa.Array, pieces: pa.Array, links: pa.Array, sizes: pa.Array) -> pa.Array:
        out = []
        for lengths, *row in zip(per_doc, pieces, links, sizes):
            numbers, own, bounds = unpacked(*row)
            sums_of = lambda values: np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[bounds])[numbers]
            ends = np.append(0, np.cumsum(lengths.values.to_numpy(), dtype=np.int64))
            count_sum, best = (np.diff(np.append(0, np.cumsum(sums_of(values)))[ends]).tolist() for values in look_up(own, table))
            out.append([{"n_best": b, "count_sum": c} for b, c in zip(best, count_sum)])
        return pa.array(out, pa.list_(pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64())])))

    found = slices.select("docs", count(F.col("docs.n_pieces"), "pieces", "links", "sizes").alias("found"))
    both = found.select(F.explode(F.arrays_zip("docs", "found")).alias("x"))
    return both.select("x.docs.id", *[f"x.docs.{name}" for name in FOUND[:4]], "x.found.n_best", "x.found.count_sum", "x.docs.groups")
