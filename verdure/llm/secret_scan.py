"""Scan for credentials: known forms by pattern, unknown ones by the entropy of their characters.

Patterns find assignments (``token = ...``), access keys and long hexadecimal strings.  Any other
long string of letters and digits is a candidate for the entropy test: a window slides over it,
symbol counts are updated for the character that enters and the one that leaves, and the part
where Shannon entropy reaches the threshold of the string's character class is reported.  Forms
that an allow-list names as harmless are left out, but not what stands beside them.  Everything is built-in Spark SQL.

Positions count Unicode code points from 0; ends are exclusive.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 8
# Spans of equal start are listed in this order.
KINDS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}

WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
# Character classes: the symbols counted and the entropy in bits that a window must reach.  Hex digits count alike in either case.
HEX_SYMBOLS, HEX_BITS = "0123456789abcdef", 2.9
MIXED_SYMBOLS, MIXED_BITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.6
# Strings that have one of these forms from end to end are identifiers or dated names rather than secrets.
# Their groups repeat possessively: others take a stack frame for each name in a path.
ALLOWED = [
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:T[0-9]{2}[0-9-]*Z?)?(?:[-_/](?:[A-Za-z][a-z]{0,14}|[0-9]{1,8}))*+$",
    r"^[A-Za-z]++(?:[-_/][A-Za-z]++)*+[-_/]?[0-9]{1,8}$",
]
# A name with one of these words is a placeholder.  What stands beside it, as in a path, is tested
# if it has a name long enough for a key; shorter ones are taken for pieces of the same placeholder.
PLACEHOLDER = r"(?i:example|placeholder|0123456789|abcdefghij)"
NAME = rf"(?![A-Za-z0-9+]*{PLACEHOLDER})[A-Za-z0-9+]++"
BESIDE = rf"(?<![A-Za-z0-9+]){NAME}(?:[/_=-]++{NAME})*+"
KEY_LIKE = rf"^(?=.*[0-9])(?=.*[A-Za-z]).*[A-Za-z0-9+]{{{WINDOW}}}"

MARK, STAND_IN = "\x01", "\x02"
SPAN = "struct<start:int,end:int,text:string>"
# Long arrays are worked through in blocks of this many items.
BLOCK = 256


def bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def in_blocks(items: Column) -> Column:
    """An array as an array of arrays of ``BLOCK`` items; null if it is empty or null."""
    starts = lambda own: F.when(F.size(own) > 0, F.sequence(F.lit(1), F.size(own), F.lit(BLOCK)))
    return bound(items, lambda own: F.transform(starts(own), lambda start: F.slice(own, start, BLOCK)))


def running(numbers: Column, combine) -> Column:
    """What ``combine`` makes of 0 and all numbers before each position, and of all numbers at the end.

    An array is copied when it grows by one item.  So results are gathered within blocks and then
    carried from block to block, which keeps the copies short in arrays of any length.
    """
    last = lambda items: F.element_at(items, -1)
    gather = lambda items: F.aggregate(items, F.array(F.lit(0)), lambda done, x: F.array_append(done, combine(last(done), x)))
    carry = lambda blocks, before: F.concat(
        F.flatten(F.transform(blocks, lambda b, k: F.transform(F.slice(b, 1, F.size(b) - 1), lambda x: combine(F.get(before, k), x)))),
        F.array(last(before)),
    )
    found = bound(F.transform(in_blocks(numbers), gather), lambda blocks: bound(gather(F.transform(blocks, last)), lambda before: carry(blocks, before)))
    return F.coalesce(found, F.array(F.lit(0)))


def matches(text: Column, pattern: str, accept=None) -> Column:
    """Positions and texts of the leftmost non-overlapping matches of ``pattern``.

    Each match is set between marks, and the text is cut at the marks: every second piece is
    a match and the lengths add up to its position.  A mark in the text itself is first
    replaced by another control character, which no pattern contains.
    """
    clean = F.replace(text, F.lit(MARK), F.lit(STAND_IN))
    cut = F.when(clean.rlike(pattern), F.split(F.regexp_replace(clean, F.lit(pattern), F.lit(f"{MARK}$0{MARK}")), MARK))

    def located(pieces: Column) -> Column:
        starts = running(F.transform(pieces, F.length), lambda at, size: at + size)
        spans = F.zip_with(pieces, starts, lambda p, at: F.struct(at.alias("start"), (at + F.length(p)).alias("end"), p.alias("text")))
        wanted = accept or (lambda piece: piece.isNotNull())
        return F.filter(spans, lambda span, i: (i % 2 == 1) & (i < F.size(pieces)) & wanted(span["text"]))

    return F.coalesce(bound(cut, located), F.array().cast(f"array<{SPAN}>"))


def dense_part(candidate: Column) -> Column:
    """First and last position of the windows with high entropy, as a struct; its fields are null if there is none.

    With counts c of the symbols in a window of W characters, the entropy is
    log2(W) - sum(c * log2(c)) / W.  Only two counts change per step, and so do two terms.
    """
    is_hex = candidate.rlike("^[0-9a-fA-F]+$")
    kind = F.struct(
        F.when(is_hex, F.lower(candidate)).otherwise(candidate).alias("text"),
        F.when(is_hex, HEX_SYMBOLS).otherwise(MIXED_SYMBOLS).alias("symbols"),
        F.when(is_hex, HEX_BITS).otherwise(MIXED_BITS).alias("bits"),
    )
    return bound(kind, lambda c: dense_windows(c["text"], c["symbols"], c["bits"]))


def dense_windows(text: Column, symbols: Column, bits: Column) -> Column:
    """``dense_part`` for a known character class."""
    term = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    codes = F.transform(F.array_remove(F.split(text, ""), ""), lambda c: F.position(c, symbols) - 1)

    def enter_and_leave(s: Column, pair: Column) -> Column:
        """Count the entering symbol, then discount the leaving one (-1: none yet)."""
        new, old = pair["new"], pair["old"]
        moved = F.transform(s["counts"], lambda c, i: F.when(i == new, c + 1).when(i == old, c - 1).otherwise(c))
        counts = F.when(new == old, s["counts"]).otherwise(moved)
        grown = F.get(s["counts"], new)
        before = F.get(s["counts"], old) + F.when(new == old, 1).otherwise(0)
        change = F.get(term, grown + 1) - F.get(term, grown)
        change = change + F.when(old >= 0, F.get(term, before - 1) - F.get(term, before)).otherwise(0.0)
        return F.struct(counts.alias("counts"), (s["total"] + change).alias("total"), (s["at"] + 1).alias("at"), s["first"].alias("first"), s["last"].alias("last"))

    def note(s: Column) -> Column:
        dense = (s["at"] >= WINDOW) & (math.log2(WINDOW) - s["total"] / WINDOW >= bits)
        return F.struct(
            s["counts"].alias("counts"),
            s["total"].alias("total"),
            s["at"].alias("at"),
            F.when(dense & s["first"].isNull(), s["at"] - WINDOW).otherwise(s["first"]).alias("first"),
            F.when(dense, s["at"]).otherwise(s["last"]).alias("last"),
        )

    none = F.lit(None).cast("int")
    start = F.struct(
        F.array_repeat(F.lit(0), F.length(symbols)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("at"), none.alias("first"), none.alias("last")
    )
    leaving = lambda codes: F.concat(F.array_repeat(F.lit(-1), WINDOW), F.slice(codes, 1, F.greatest(F.size(codes) - WINDOW, F.lit(0))))
    pair = lambda new, old: F.struct(new.alias("new"), old.alias("old"))
    pairs = bound(codes, lambda own: F.slice(F.zip_with(own, leaving(own), pair), 1, F.size(own)))
    step = lambda s, pair: F.element_at(F.transform(F.array(enter_and_leave(s, pair)), note), 1)
    return F.aggregate(pairs, start, step, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))


def candidates(text: Column) -> Column:
    """Strings for the entropy test: long runs of letters and digits, without what is harmless in them."""
    harmless = lambda c: reduce(Column.__or__, map(c.rlike, ALLOWED))
    moved = lambda part, by: F.struct((part["start"] + by).alias("start"), (part["end"] + by).alias("end"), part["text"].alias("text"))
    beside = lambda c: F.transform(matches(c["text"], BESIDE, lambda part: part.rlike(KEY_LIKE)), lambda part: moved(part, c["start"]))
    runs = F.transform(matches(text, CANDIDATE), lambda c: F.when(c["text"].rlike(PLACEHOLDER), beside(c)).otherwise(F.array(c)))
    return F.filter(F.flatten(runs), lambda c: ~harmless(c["text"]))


def outside(parts: Column, known: Column) -> Column:
    """The (start, end, text) parts that don't lie within one of the known spans."""
    place = lambda spans, rank, text: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), text(s).alias("text")))
    both = F.sort_array(F.concat(place(known, 0, lambda s: F.lit("")), place(parts, 1, lambda s: s["text"])))

    def new(spans: Column) -> Column:
        ends = running(F.transform(spans, lambda s: F.when(s["rank"] == 0, s["end"]).otherwise(0)), F.greatest)
        return bound(ends, lambda reach: F.filter(spans, lambda s, i: (s["rank"] == 1) & (s["end"] > F.get(reach, i))))

    return F.when(F.size(parts) > 0, bound(both, new))


def entropy_spans(text: Column, known: Column) -> Column:
    """Dense parts of the candidate strings that patterns have not found."""
    tested = F.transform(outside(candidates(text), known), lambda c: F.struct(c["start"].alias("at"), dense_part(c["text"]).alias("part")))
    dense = F.transform(
        F.filter(tested, lambda c: c["part"]["first"].isNotNull()),
        lambda c: F.struct((c["at"] + c["part"]["first"]).alias("start"), (c["at"] + c["part"]["last"]).alias("end"), F.lit("").alias("text")),
    )
    return F.coalesce(outside(dense, known), F.array().cast("array<struct<start:int,rank:int,end:int,text:string>>"))


def with_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per document: the input row as ``row`` and its ``secrets``.

    ``secrets`` is an array of (start, rank, end, kind), sorted by position, then in the order
    assign, access, hex, entropy.  An entropy span inside a pattern's span is left out, as it
    finds nothing new.  A null text has no secrets.
    """
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    accept = {"assign": lambda piece: F.length(F.regexp_extract(piece, ASSIGN, 2)) >= MIN_ASSIGNED}
    ranked = lambda spans, rank, kind: F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))
    )
    known = F.concat(*[ranked(matches(text, pattern, accept.get(kind)), rank, kind) for rank, (kind, pattern) in enumerate(KINDS.items())])
    return (
        docs.select(F.struct("*").alias("row"))
        .withColumn("_known", known)
        .withColumn("_dense", ranked(entropy_spans(text, F.col("_known")), len(KINDS), "entropy"))
        .select("row", F.sort_array(F.concat("_known", "_dense")).alias("secrets"))
    )


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per known form, a digest of the known spans and all spans of every document."""
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return with_secrets(docs).select(
        f"row.{id_col}",
        *map(count, [*KINDS, "entropy"]),
        F.sha2(span_list(known).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
    )


def redact(docs: DataFrame, text_col: str = "text", placeholder: str = "[SECRET]") -> DataFrame:
    """The documents with each secret replaced by ``placeholder``; all rows and columns stay.

    Overlapping spans get one placeholder.  A column ``n_chars`` of the input follows the new text.
    """
    text = F.col("row")[text_col]
    size = F.length(text)
    ends = running(F.transform("secrets", lambda s: s["end"]), F.greatest)
    starts = F.concat(F.transform("secrets", lambda s: s["start"]), F.array(size))
    between = F.filter(F.zip_with(ends, starts, lambda a, b: F.struct(a.alias("from"), b.alias("to"))), lambda x: x["from"] <= x["to"])
    # A position in a text is found by counting from its start, so each block of pieces is cut out first.
    cut = lambda whole, origin, x: F.substring(whole, x["from"] - origin + 1, x["to"] - x["from"])
    span = lambda block: F.struct(block[0]["from"].alias("from"), F.element_at(block, -1)["to"].alias("to"))
    joined = lambda block: bound(
        cut(text, F.lit(0), span(block)), lambda part: F.array_join(F.transform(block, lambda x: cut(part, block[0]["from"], x)), placeholder)
    )
    merged = F.array_join(F.transform(in_blocks(between), joined), placeholder)
    clean = F.when(F.size("secrets") > 0, merged).otherwise(text)
    columns = [F.col("row")[c].alias(c) for c in docs.columns]
    out = with_secrets(docs, text_col).withColumn("_clean", clean)
    for i, name in enumerate(docs.columns):
        if name == text_col:
            columns[i] = F.col("_clean").alias(name)
        elif name == "n_chars":
            kind = docs.schema[name].dataType
            columns[i] = F.when(F.size("secrets") > 0, F.length("_clean").cast(kind)).otherwise(F.col("row")[name]).alias(name)
    return out.select(columns)
