"""Find benchmark items inside documents, also with small changes.

An item of length m may differ from a passage by k edits.  Cut into k + 1 pieces, it keeps at least
one piece unchanged (pigeonhole), so one pass with an Aho-Corasick automaton of all pieces finds
every place worth a look.  There, Myers' bit-parallel algorithm gives the exact edit distance.
Short items prove a leak only if they occur unchanged and as words of their own.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.session import ship_package

# Edits allowed per character of an item.
EDIT_SHARE = 0.08
# Items shorter than this must occur unchanged and may not begin or end inside a word.
SHORT_ITEM_CHARS = 40
# Thai, Lao, Myanmar, Khmer, Chinese and Japanese are written without spaces: words can end at any character.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
# Items searched in one pass over the documents; more items take more passes.
BLOCK_ITEMS = 20_000


def normalised(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def in_word(c: str) -> bool:
    """Whether ``c`` is a letter, mark or digit of a script that puts spaces between words."""
    return unicodedata.category(c)[0] in "LMN" and not UNSPACED.match(c)


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word of ``text`` goes on across ``start`` or ``end``."""
    return not any(0 < at < len(text) and in_word(text[at - 1]) and in_word(text[at]) for at in (start, end))


def best_distance(item: str, text: str) -> int:
    """Smallest edit distance between ``item`` and any part of ``text`` (Myers 1999, one bit per item character)."""
    places = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    full, last = (1 << len(item)) - 1, len(item) - 1
    up, down, score = full, 0, len(item)
    best = score
    for c in text:
        match = places.get(c, 0)
        cross = (((match & up) + up) ^ up) | match | down
        more, less = down | (full & ~(cross | up)), up & cross
        score += (more >> last & 1) - (less >> last & 1)
        best = min(best, score)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | (full & ~(match | down | more)), more & (match | down)
    return best


class ItemSearch:
    """Searches texts for the items of one block."""

    def __init__(self, items: list[str], edit_share: float):
        import ahocorasick

        self.items = items
        self.short = [len(item) < SHORT_ITEM_CHARS for item in items]
        self.budgets = [0 if short else int(len(item) * edit_share) for item, short in zip(items, self.short)]
        pieces = defaultdict(list)
        for number, (item, budget) in enumerate(zip(items, self.budgets)):
            cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[item[start:end]].append((number, end))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, uses)
        self.automaton.make_automaton()

    def found(self, text: str | None) -> dict[int, int]:
        """Numbers of the items in ``text`` with their smallest distance."""
        text = normalised(text)
        starts, whole = defaultdict(set), {}
        for at, uses in self.automaton.iter(text):
            for number, end in uses:
                if not self.short[number]:
                    starts[number].add(at + 1 - end)
                elif number not in whole and stands_alone(text, at + 1 - end, at + 1):
                    whole[number] = 0
        return whole | {n: d for n, own in starts.items() if (d := self.distance(n, sorted(own), text)) <= self.budgets[n]}

    def distance(self, number: int, starts: list[int], text: str) -> int:
        """Smallest distance near the given starts; starts within one budget share a window."""
        item, budget = self.items[number], self.budgets[number]
        best, k = len(item), 0
        while k < len(starts) and best:
            first = last = starts[k]
            while k < len(starts) and starts[k] <= last + budget:
                last = starts[k]
                k += 1
            window = text[max(0, first - budget) : last + len(item) + budget]
            best = 0 if item in window else min(best, best_distance(item, window))
        return best


@lru_cache(maxsize=2)
def search(block: Broadcast, edit_share: float) -> ItemSearch:
    """One automaton per worker process and block."""
    return ItemSearch(block.value, edit_share)


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[list[tuple]]:
    """The searchable items (id, normalised text), in blocks of bounded size."""
    rows = ((row[0], normalised(row[1])) for row in benchmark.select(id_col, text_col).toLocalIterator())
    rows = (row for row in rows if any(map(str.isalnum, row[1])))
    while block := list(islice(rows, size)):
        yield block


def with_items(docs: DataFrame, items: list[str], edit_share: float, text_col: str) -> DataFrame:
    """One row per document: the input row as ``row``, the numbers of the ``items`` it holds and their ``distances``."""
    ship_package(docs.sparkSession)
    block = docs.sparkSession.sparkContext.broadcast(items)

    @F.pandas_udf("items array<int>, distances array<int>")
    def look(texts: pd.Series) -> pd.DataFrame:
        found = [search(block, edit_share).found(text) for text in texts]
        return pd.DataFrame({"items": [list(f) for f in found], "distances": [list(f.values()) for f in found]})

    return docs.select(F.struct("*").alias("row"), look(F.col(text_col)).alias("found")).select("row", "found.*")


def find_items(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", edit_share: float = EDIT_SHARE
) -> DataFrame:
    """Each pair of a document and a benchmark item that it holds, with the edit ``distance``.

    Case and white space are ignored.  Items under 40 characters must occur unchanged, as words of their own;
    a single common word is thus found in every document that uses it.  Items without a letter or digit are not searched.
    Repeated documents or items give repeated rows; documents without an item give none.
    """
    spark = docs.sparkSession
    slim = docs.select(id_col, text_col)
    kinds = f"number int, {item_col} {benchmark.schema[item_col].dataType.simpleString()}"
    pairs = spark.createDataFrame([], f"{id_col} {docs.schema[id_col].dataType.simpleString()}, {item_col} {benchmark.schema[item_col].dataType.simpleString()}, distance int")
    for block in item_blocks(benchmark, item_col, text_col, BLOCK_ITEMS):
        names = spark.createDataFrame([(number, name) for number, (name, _) in enumerate(block)], kinds)
        found = with_items(slim, [text for _, text in block], edit_share, text_col)
        each = found.select(F.col("row")[id_col].alias(id_col), F.explode(F.arrays_zip("items", "distances")).alias("hit"))
        pairs = pairs.union(
            each.join(F.broadcast(names), F.col("hit.items") == F.col("number")).select(id_col, item_col, "hit.distances")
        )
    return pairs


def without_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", edit_share: float = EDIT_SHARE) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    for block in item_blocks(benchmark, text_col, text_col, BLOCK_ITEMS):
        docs = with_items(docs, [text for _, text in block], edit_share, text_col).where(F.size("items") == 0).select("row.*")
    return docs
