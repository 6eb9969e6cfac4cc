"""Toxicity scores from a factorization machine over hashed terms.

A linear model weighs each term alone.  A factorization machine also gives each pair of terms
the product of their factor vectors, and so learns that an insult next to a mention of a group
is worse than either of them.  Terms are runs of letters in lower case, known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.llm.common import WORD_CODES, text_slices, word_hashes
from verdure.session import ship_package

# At most about this many labelled texts train the model.
SAMPLE_ROWS = 20_000
# The terms that tell the labels apart best become features, if the gap is beyond chance (in standard errors).
TERMS = 4096
LEAST_GAP = 4.0
FACTORS = 4
EPOCHS = 15
BATCH = 128
RATE = 0.1
SHRINK = 1e-4
SLICE_BYTES = 4 << 20

# Only letters belong to terms: other ASCII characters separate them.
LETTER_CODES = np.where((np.arange(256) >= 128) | ((WORD_CODES >= 97) & (WORD_CODES <= 122)), WORD_CODES, 0).astype(np.uint8)


def text_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct term hashes of each text."""
    for start, stop in text_slices(texts, SLICE_BYTES):
        hashes, counts = word_hashes(texts.slice(start, stop - start), LETTER_CODES)
        yield from map(np.unique, np.split(hashes, np.cumsum(counts)[:-1]))


@dataclass(frozen=True)
class FactorizationMachine:
    """Weights of the chosen terms; their hashes are sorted."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def features(self, terms: np.ndarray) -> np.ndarray:
        """Positions of the known terms among ``terms``."""
        if not len(self.terms):
            return np.array([], np.int64)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return at[self.terms[at] == terms]

    def margin(self, features: np.ndarray) -> float:
        own = self.factors[features]
        return self.bias + self.weights[features].sum() + 0.5 * (own.sum(axis=0) ** 2 - (own**2).sum(axis=0)).sum()

    def score(self, terms: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(self.features(terms)), -30, 30))))


def chosen_terms(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The terms whose share of texts differs most between the labels, in standard errors."""
    terms, where = np.unique(np.concatenate([*texts, np.array([], np.uint64)]), return_inverse=True)
    toxic = np.repeat(labels, [len(t) for t in texts])
    n1, n0 = max(labels.sum(), 1), max((1 - labels).sum(), 1)
    with_1, with_0 = np.bincount(where, toxic, len(terms)), np.bincount(where, 1 - toxic, len(terms))
    share = (with_1 + with_0) / (n1 + n0)
    gap = np.abs(with_1 / n1 - with_0 / n0) / np.sqrt(share * (1 - share + 1 / (n1 + n0)) * (1 / n1 + 1 / n0))
    telling = np.flatnonzero((with_1 + with_0 >= 3) & (gap >= LEAST_GAP))
    return np.sort(terms[telling[np.argsort(-gap[telling], kind="stable")[:TERMS]]])


def fit(texts: list[np.ndarray], labels: np.ndarray) -> FactorizationMachine:
    """Logistic loss, minimised by AdaGrad in small batches; the same input gives the same model."""
    random = np.random.default_rng(7)
    terms = chosen_terms(texts, labels)
    share = np.clip(labels.mean() if len(labels) else 0.0, 1e-4, 1 - 1e-4)
    model = FactorizationMachine(terms, float(np.log(share / (1 - share))), np.zeros(len(terms)), random.normal(0, 0.02, (len(terms), FACTORS)))
    rows = [model.features(t) for t in texts]
    used_w, used_v = np.full(len(terms), 1e-6), np.full((len(terms), FACTORS), 1e-6)
    for _ in range(EPOCHS if len(terms) else 0):
        order = random.permutation(len(rows))
        for start in range(0, len(order), BATCH):
            slope_w, slope_v = np.zeros_like(used_w), np.zeros_like(used_v)
            for k in order[start : start + BATCH]:
                f = rows[k]
                error = 1 / (1 + np.exp(-np.clip(model.margin(f), -30, 30))) - labels[k]
                own = model.factors[f]
                slope_w[f] += error
                slope_v[f] += error * (own.sum(axis=0) - own)
            slope_w += SHRINK * BATCH * model.weights
            slope_v += SHRINK * BATCH * model.factors
            for slope, used, values in ((slope_w, used_w, model.weights), (slope_v, used_v, model.factors)):
                used += slope**2
                values -= RATE * slope / np.sqrt(used)
    return model


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", text_col: str = "text") -> FactorizationMachine:
    """Fit on a sample of about ``SAMPLE_ROWS`` labelled texts, chosen by a hash of the id.

    Tasks turn the texts into term hashes; only those reach the driver, which fits the model.  A document
    with several labels is toxic if one of them says so; labels without an id or a value are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("label"))
    total = known.count()
    chosen = known.where(F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE_ROWS / max(total, 1))))

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([terms.tobytes() for terms in text_terms(texts)], pa.binary())

    sample = docs.select(id_col, F.col(text_col).cast("string").alias("_text")).join(F.broadcast(chosen), id_col)
    rows = sample.select(id_col, packed("_text").alias("terms"), "label").toArrow().sort_by([(id_col, "ascending"), ("terms", "ascending")])
    texts = [np.frombuffer(terms.as_buffer(), np.uint64) for terms in rows["terms"]]
    return fit(texts, (rows["label"].to_numpy() > 0).astype(np.float64))


def with_toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> DataFrame:
    """One row per document: the input row as ``row`` and its ``score`` from 0 to 1; a null text counts as empty."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(terms) for terms in text_terms(texts)], pa.float64())

    return docs.select(F.struct("*").alias("row"), scores(F.col(text_col).cast("string")).alias("score"))
