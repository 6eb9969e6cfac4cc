"""Every corpus operator gives a defined result for odd rows and for empty tables."""

import os

import pytest

from verdure.llm import decontaminate, language_id, language_model, mixing, quality, secret_scan, simhash, tokens, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, score double, fingerprint string, epoch int, n_words int"


def odd_rows():
    """Made-up documents: nulls everywhere, no words, one huge text, repeated rows and ids, ties."""
    words = "one two three four five six seven eight nine ten".split()
    plain = " ".join(words[i % 10] + str(i) for i in range(60))
    rest = ("x", 1.0, "f", 7, 3)
    return [
        (None, None, None, None, None, None, None, None, None, None),
        (1, "", "en", "a", 0, *rest),
        (2, " \t\n", "en", "a", 3, *rest),
        (3, "123 !? 456", "en", None, 10, *rest),
        (4, plain, "en", "a", len(plain), *rest),
        (4, plain, "en", "a", len(plain), *rest),
        (5, plain, None, "b", len(plain), *rest),
        (6, " ".join(f"word{i}" for i in range(60_000)), "de", "b", 1, *rest),
        (7, "é" * 5000, "fr", "b", 5000, *rest),
    ]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(spark, request):
    return spark.createDataFrame(odd_rows() if request.param == "odd" else [], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(4, 1, 0), (4, None, 1), (None, 1, 1), (6, 0, 0)], "doc_id long, quality int, toxic int")


def ids(df, column="doc_id"):
    return sorted((row[0] for row in df.select(column).collect()), key=str)


def test_reports_have_one_row_per_document(docs, labels):
    own = ids(docs)
    assert ids(quality.quality_report(docs, labels)) == own
    assert ids(secret_scan.secret_report(docs)) == own
    assert ids(simhash.similar_documents(docs)) == own
    assert ids(tokens.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))) == own
    assert ids(toxicity.with_toxicity(docs, toxicity.learn(docs, labels)), "row.doc_id") == own
    assert ids(language_model.with_scores(docs, language_model.train(docs)), "row.doc_id") == own
    found = language_id.with_language(docs, language_id.sample_languages(docs))
    assert ids(found, "row.doc_id") == own
    for row in found.collect():
        assert row.lang_pred != "und" or not any(map(str.isalpha, row.row.text or "")), row.row.doc_id


def test_filters_keep_the_columns(spark, docs, labels):
    items = spark.createDataFrame([(1, None), (2, ""), (3, " ".join(f"word{i}" for i in range(500, 520)))], "item_id long, text string")
    for kept in (quality.keep_good(docs, labels), simhash.keep_one_of_each(docs), decontaminate.without_items(docs, items), secret_scan.redact(docs)):
        assert kept.dtypes == docs.dtypes
        kept.collect()
    assert ids(secret_scan.redact(docs)) == ids(docs)
    assert ids(decontaminate.find_items(docs, items)) == ([6] if ids(docs) else [])
    mixed = mixing.mix(docs)
    assert mixed.columns == [*docs.columns, "epoch_", "position"]
    assert set(ids(mixed)) == set(ids(docs))


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    assert ids(simhash.keep_one_of_each(docs)) == [1, 3, 4, 6, 7]
