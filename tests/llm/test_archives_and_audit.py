"""Web archives by round trip, and the filter audit against running every order of the filters."""

import base64
import collections
import gzip
import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from verdure.llm import filter_audit, warc


def archived(spark, rows, schema="page_id long, url string, html string", **more):
    return warc.write_archives(spark.createDataFrame(rows, schema).repartition(3), "page_id", "url", "html", **more)


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_pages_come_back_whole(spark, monkeypatch):
    """The pages are made up for the test; chunks are small, so that most payloads have several."""
    monkeypatch.setattr(warc, "CHUNK_BYTES", 64)
    rng = random.Random(3)
    pool = ["", None, "<html>é日本👍</html>" * 9, "x" * 64, "\r\n\r\nWARC/1.1\r\n\r\n" * 8, *["".join(rng.choices("ab<>\n", k=rng.randrange(500))) for _ in range(8)]]
    rows = [(i, rng.choice([None, f"http://a/{i}", "http://a/b c\r\nWARC-Type: x"]), rng.choice(pool)) for i in range(60)]
    archives = archived(spark, rows)
    assert archives.agg(F.sum("records")).first()[0] == len(rows)
    chunks = warc.read_archives(archives)
    content = collections.defaultdict(dict)
    for row in chunks.collect():
        content[int(row.record_id)][row.chunk] = bytes(row.data)
    largest = {}
    for i, _, html in rows:
        largest[html or ""] = i
    found = {int(r.record_id): r for r in warc.payload_summary(chunks).collect()}
    assert set(found) == set(range(60)) and all(r.intact for r in found.values())
    for i, _, html in rows:
        row, keeper = found[i], largest[html or ""]
        assert (row.payload_bytes, row.payload_digest) == (len((html or "").encode()), digest(html))
        assert (row.record_type, row.refers_to) == (("response", None) if i == keeper else ("revisit", str(keeper)))
        parts = content[i]
        assert b"".join(parts[k] for k in range(len(parts))) == ((html or "").encode() if i == keeper else b"")
    whole = gzip.open(archives.first().path.removeprefix("file:"), "rb").read()
    assert whole.startswith(b"WARC/1.1\r\nWARC-Type: ") and b"\r\nWARC-Type: x" not in whole


def test_odd_pages(spark):
    """Rows without identifier, repeated rows, short payloads that stay apart, and no rows at all."""
    schema = "page_id long, url string, html string, digest string, chunk int, id int"
    rest = ("d", 1, 2)
    rows = [(None, "u", "same", *rest), (1, "u", "same", *rest), (2, "u", "same", *rest), (2, "u", "same", *rest), (3, None, None, *rest)]
    found = warc.payload_summary(warc.read_archives(archived(spark, rows, schema))).collect()
    assert sorted((str(r.record_id), r.record_type, r.refers_to) for r in found) == [
        ("1", "revisit", "2"), ("2", "response", None), ("2", "response", None), ("3", "response", None), ("None", "response", None)]
    apart = warc.payload_summary(warc.read_archives(archived(spark, rows, schema, min_bytes=5))).collect()
    assert {r.record_type for r in apart} == {"response"}
    assert warc.read_archives(archived(spark, [], schema)).count() == 0


def by_running_all_orders(rows, labels):
    """Apply the filters one after the other in each order."""
    lines = []
    text_of = lambda r: r[1] or ""
    for part in {r[2] or "" for r in rows}:
        own = [r for r in rows if (r[2] or "") == part]
        def fails(r):
            text = text_of(r)
            words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
            out = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
            out += "C" * (100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text)) + "D" * any(c in "#$%&*|" for c in text)
            return out + "E" * any(text_of(o) == text and o[0] < r[0] for o in rows)
        failing = [(r[0], fails(r)) for r in own]
        shapley, steps = collections.Counter(), []
        for order in map("".join, itertools.permutations("ABCDE")):
            left = dict(enumerate(failing))
            for step, name in enumerate(order, 1):
                hit = {k for k, (_, f) in left.items() if name in f}
                late = sum(name in f for k, (_, f) in enumerate(failing) if k not in left)
                marked = lambda mark: sum(labels.get(failing[k][0], (0, 0))[mark] == 1 for k in hit)
                left = {k: v for k, v in left.items() if k not in hit}
                shapley[name] += len(hit)
                steps.append((part, order, step, len(left), len(hit), late, sum(f == name for _, f in failing), marked(0), marked(1)))
        lines += [(*s, shapley[s[1][s[2] - 1]]) for s in steps]
    return sorted(lines)


def test_audit_matches_running_all_orders(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["ABC", "a|b", "x\ty"]
    make = lambda: " ".join(rng.choices(words if rng.random() < 0.5 else words[:40] + words[-3:] * rng.randrange(2), k=rng.choice([0, 5, 199, 200, 260])))
    pool = [make() for _ in range(25)] + [None, ""]
    rows = [(i // 2 if i < 6 else i, rng.choice(pool), rng.choice(["en", "de", None, ""])) for i in range(90)]
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(0, 90, 2)}
    facts = filter_audit.text_filters(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"),
        spark.createDataFrame([(i, *marks) for i, marks in labels.items()], "doc_id long, quality int, toxic int"))
    found = filter_audit.audit(facts, {name: F.col(name) for name in "ABCDE"}, F.col("part"), F.col("good"), F.col("toxic"))
    assert sorted(map(tuple, found.collect())) == by_running_all_orders(rows, labels)


@pytest.mark.parametrize("rows", [[], [(None, None, None, "p", 1), (None, None, None, "p", 1)]])
def test_audit_of_odd_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string, good int")
    facts = filter_audit.text_filters(docs, spark.createDataFrame([(None, 1, 1)], "doc_id long, quality int, toxic int"))
    found = filter_audit.audit(facts, {name: F.col(name) for name in "ABCDE"}, F.col("part"), F.col("good"), F.col("toxic")).collect()
    assert len(found) == (600 if rows else 0) and all(r.part == "" and r.kept + r.removed <= 2 and r.good_lost == 0 for r in found)
