"""Quality rules whose cutoffs carry a statistical guarantee.

A rule rejects a document when a measure of its text (repetition, symbols, repeated
lines, capitals, word length) exceeds a cutoff.  Cutoffs are not guessed.  Documents
labelled good or bad serve as a holdout, and within each stratum a cutoff is eligible
only if an exact binomial test shows that it rejects less than a given share of good
documents.  The error level is divided by the number of tests made, so that all chosen
cutoffs hold together with the stated confidence.  Everything is built-in Spark SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from verdure.llm.common import SPACE, WORD, split_words, stored

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The cutoffs that may be chosen for each measure; a document is rejected above its cutoff.
CUTOFFS = {
    "repeat_share": [0.02, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3],
    "symbol_share": [0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2],
    "dup_line_share": [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7],
    "capital_share": [0.05, 0.1, 0.15, 0.2, 0.3, 0.5, 0.7],
    "word_length": [8.0, 10.0, 12.0, 15.0, 20.0, 30.0, 50.0],
}
MAX_FALSE_REJECTION = 0.03
CONFIDENCE = 0.95


def with_statistics(docs: DataFrame, text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """One row per document: the input row as ``row``, its ``stratum`` and its counts.

    A null text counts as empty, a null stratum as the stratum ``""``.  Windows of eight
    words are compared by 64-bit hashes, built by doubling (1, 2, 4, 8 words), so the work
    is linear in the text.  Only texts that do repeat a window sort their windows.
    """
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    pair = lambda name, step: F.transform(name, lambda h, i: F.xxhash64(h, F.get(F.col(name), i + step)))
    n_windows = F.col("n_words") - (WINDOW_WORDS - 1)
    by_hash = F.col("_sorted")
    return (
        docs.select(F.struct("*").alias("row"))
        .withColumn("stratum", F.coalesce(F.col("row")[stratum_col].cast("string"), F.lit("")))
        .withColumn("_words", split_words(text))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"))
        .withColumn("n_capitals", F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("_lines")))
        .withColumn("_one", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_two", pair("_one", 1))
        .withColumn("_four", pair("_two", 2))
        .withColumn("_all", F.when(n_windows > 1, F.slice(pair("_four", 4), 1, F.greatest(n_windows, F.lit(1)).cast("int"))))
        .withColumn("_repeats", F.size(F.array_distinct("_all")) < F.size("_all"))
        .withColumn("_sorted", F.when(F.col("_repeats"), F.sort_array(F.transform("_all", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn(
            "_starts",
            F.sort_array(
                F.transform(
                    F.filter(by_hash, lambda x, i: (x["h"] == F.get(by_hash, i + 1)["h"]) | (x["h"] == F.get(by_hash, i - 1)["h"])),
                    lambda x: x["i"],
                )
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.coalesce(
                F.aggregate(
                    F.transform("_starts", lambda p, i: F.least(F.get(F.col("_starts"), i + 1) - p, F.lit(WINDOW_WORDS))),
                    F.lit(0).cast("long"),
                    lambda total, covered: total + covered,
                ),
                F.lit(0).cast("long"),
            ),
        )
        .select("row", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
    )


def base_failed() -> Column:
    """Too few words, or too large a share of words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def measures() -> dict[str, Column]:
    """The measures that cutoffs apply to; each is higher for worse texts, and 0 without words."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    return {
        "repeat_share": share("n_repeat_words", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "capital_share": share("n_capitals", "word_chars"),
        "word_length": share("word_chars", "n_words"),
    }


def log_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for x >= 1 (Stirling's series at x + 8)."""
    shift = 8
    y = x + shift
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    product = F.log(x)
    for step in range(1, shift):
        product = product + F.log(x + step)
    return series - product


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly from its largest term downwards; for k <= n * p."""
    top = log_gamma(n + 1.0) - log_gamma(k + 1.0) - log_gamma(n - k + 1.0) + k * math.log(p) + (n - k) * math.log1p(-p)
    terms = F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("long"), k.cast("long"))).otherwise(F.array().cast("array<long>")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda s, j: F.struct(
            (s["term"] * (k - j + 1) / (n - k + j) * ((1 - p) / p)).alias("term"),
            (s["total"] + s["term"] * (k - j + 1) / (n - k + j) * ((1 - p) / p)).alias("total"),
        ),
        lambda s: s["total"],
    )
    return F.least(F.lit(1.0), F.exp(top) * terms)


def learn_cutoffs(
    statistics: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    label_col: str = "quality",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Choose a cutoff per stratum and measure: columns ``stratum``, ``cutoffs`` (map from measure).

    The allowed share of falsely rejected good documents is divided among the measures,
    and the error level among all tests of all strata (Bonferroni).  Of the cutoffs that
    pass, the one that gains most (share of bad documents rejected minus share of good ones)
    is taken, the loosest on a tie; a measure without a gain gets no cutoff.  Strata with too
    few labelled documents for any proof are absent.  A document with several labels counts
    as bad if one of them is bad; labels without an id or a value are ignored.

    Only documents that the base rules keep take part.
    """
    labelled = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id"))
        .agg(F.min(F.col(label_col) > 0).alias("good"))
    )
    rows = (
        statistics.where(~base_failed())
        .select(F.col("row")[id_col].alias("_id"), "stratum", F.array(*measures().values()).alias("values"))
        .join(labelled, "_id")
    )
    grid = F.array(*[F.array(*map(F.lit, cuts)) for cuts in CUTOFFS.values()])
    names = F.array(*map(F.lit, CUTOFFS))
    passed = (
        rows.select("stratum", "good", F.posexplode("values").alias("m", "value"))
        .withColumn("rank", F.size(F.filter(F.get(grid, F.col("m")), lambda c: c < F.col("value"))))
        .groupBy("stratum", "m", "rank")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .groupBy("stratum", "m")
        .agg(F.collect_list(F.struct("rank", "good", "bad")).alias("counts"), F.sum("good").alias("n"), F.sum("bad").alias("n_bad"))
    )
    above = lambda part: F.aggregate(F.filter("counts", lambda x: x["rank"] > F.col("at")), F.lit(0).cast("long"), lambda s, x: s + x[part])
    tested = (
        passed.select("*", F.posexplode(F.get(grid, F.col("m"))).alias("at", "cutoff"))
        .select("stratum", "n", F.get(names, F.col("m")).alias("measure"), "cutoff", above("good").alias("k"), above("bad").alias("caught"), "n_bad")
        .crossJoin(F.broadcast(passed.agg(F.countDistinct("stratum").alias("strata"))))
    )
    share = max_false_rejection / len(CUTOFFS)
    tests = F.col("strata") * sum(map(len, CUTOFFS.values()))
    gain = F.coalesce(F.try_divide(F.col("caught").cast("double"), F.col("n_bad")), F.lit(0.0)) - F.col("k") / F.col("n")
    proven = F.when(F.col("k") <= F.col("n") * share, binomial_tail(F.col("k"), F.col("n"), share) <= (1 - confidence) / tests)
    best = W.partitionBy("stratum", "measure").orderBy(F.desc("gain"), F.desc("cutoff"))
    return (
        tested.where((F.col("n") > 0) & proven)
        .withColumn("gain", gain)
        .where(F.col("gain") > 0)
        .withColumn("place", F.row_number().over(best))
        .where("place = 1")
        .groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("cutoffs"))
    )


def judge(statistics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (names, in fixed order) and ``kept``."""
    broken = F.array_compact(
        F.array(*[F.when(value > F.try_element_at("cutoffs", F.lit(name)), F.lit(name)) for name, value in measures().items()])
    )
    return (
        statistics.join(cutoffs, "stratum", "left")
        .withColumn("base_failed", base_failed())
        .withColumn("failed_rules", broken)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("cutoffs")
    )


def quality_report(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts and verdict of every document, one row per input row; an empty text fails."""
    slim = with_statistics(docs).withColumn("row", F.struct(F.col("row")[id_col].alias(id_col)))
    statistics = stored(slim, "text-statistics")
    judged = judge(statistics, stored(learn_cutoffs(statistics, labels, id_col), "cutoffs"))
    return judged.select(
        f"row.{id_col}", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that pass, with their own columns.

    The documents are stored once with their counts, so that learning the cutoffs and applying
    them need no second pass over the words.  The table of cutoffs has one row per stratum.
    """
    statistics = stored(with_statistics(docs), "text-statistics")
    return judge(statistics, stored(learn_cutoffs(statistics, labels, id_col), "cutoffs")).where("kept").select("row.*")
