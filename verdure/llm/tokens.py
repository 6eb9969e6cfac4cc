"""Token counts by a public tokenizer file, without keeping any tokens."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.session import ship_package

# Texts or pieces handed to the tokenizer at once hold about this many bytes.
BATCH_BYTES = 1 << 18
# Counts of words are remembered per worker; the memory is emptied at this number of words.
REMEMBERED_WORDS = 1_000_000
# Before a single space between two letters, every supported tokenizer starts a new word.
SAFE_BOUNDARY = re.compile(r"(?<=[A-Za-z])(?= [A-Za-z])")


def by_bytes(pieces: list, limit: int = BATCH_BYTES) -> list[list]:
    """Cut a list into consecutive batches of about ``limit`` bytes each."""
    batches, size = [[]], 0
    for piece in pieces:
        if size >= limit:
            batches.append([])
            size = 0
        batches[-1].append(piece)
        size += len(piece)
    return batches


def safe_pieces(text: str, limit: int = BATCH_BYTES) -> list[str]:
    """Split a long text into pieces of ``limit`` characters or a little more, where no token can cross."""
    cuts = [0]
    while len(text) - cuts[-1] > limit and (found := SAFE_BOUNDARY.search(text, cuts[-1] + limit)):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class TokenCounter:
    """Counts the tokens of texts with one tokenizer file of the ``tokenizers`` library.

    Some tokenizers drop white space, so that a text has the tokens of its words.  They get each
    distinct word once.  The others get whole texts, split only where that changes no token.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.by_word = self.lengths([" \n", "\t"]) == [0, 0]
        self.known: dict[bytes, int] = {}

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(e) for batch in by_bytes(texts) for e in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a null text has none."""
        if not self.by_word:
            pieces = [safe_pieces(t or "") for t in texts]
            totals = [0, *accumulate(self.lengths([p for own in pieces for p in own]))]
            ends = [0, *accumulate(map(len, pieces))]
            return [totals[b] - totals[a] for a, b in zip(ends, ends[1:])]
        counts = []
        for batch in by_bytes([(t or "").encode("utf-8", "surrogatepass") for t in texts], 4 * BATCH_BYTES):
            words = [text.split() for text in batch]
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            new = list({word for own in words for word in own} - self.known.keys())
            self.known.update(zip(new, self.lengths([word.decode("utf-8", "replace") for word in new])))
            counts += [sum(map(self.known.__getitem__, own)) for own in words]
        return counts


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One counter per worker process and file."""
    return TokenCounter(path)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text, one row per input row.

    Special strings inside a text count as the tokenizer handles them by default; no begin or end
    tokens are added.  ``tokenizer_path`` must exist on every worker.  Null and empty texts have 0 tokens.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series(counter(tokenizer_path).count(texts.tolist()), dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(id_col, F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
