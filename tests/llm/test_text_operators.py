"""Corpus operators against brute-force versions on texts that the tests make up."""

import collections
import hashlib
import math
import random
import re

from tokenizers import Tokenizer

from verdure.llm import chat, decontaminate, language_id, language_model, mixing, quality, secret_scan, simhash, tokens, toxicity

WORDS = "a the of river stone green light paper walks over under near quickly idiot".split()


def texts(count, seed=3, longest=80):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randrange(longest))) for _ in range(count)]


def frame(spark, rows, **more):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}") for i, t in enumerate(rows)], "doc_id long, text string, lang string, source string")


def test_counts_of_repeated_windows(spark):
    rows = texts(60) + ["a b c d e f g h " * 5, "x\nx\n \nx"]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for row in quality.quality_report(frame(spark, rows), labels).collect():
        words = rows[row.doc_id].split()
        windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))


def test_binomial_tail_is_exact(spark):
    cases = [(k, n, p) for n in (1, 10, 300) for k in (0, 1, 5) for p in (0.01, 0.3) if k <= n * p]
    for k, n, p in cases:
        exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        frame = spark.createDataFrame([(k, n)], "k long, n long")
        assert math.isclose(frame.select(quality.binomial_tail(frame.k, frame.n, p)).first()[0], exact, rel_tol=1e-9)


def test_cutoffs_need_proof(spark):
    """Symbols mark the bad texts; twenty labelled texts prove nothing, three thousand do."""
    good, bad = " ".join(f"w{i}" for i in range(30)), " ".join(f"w{i}##" for i in range(30))
    for count, rejected in ((20, 0), (3000, 750)):
        rows = [(i, bad if i % 4 == 0 else good, "en") for i in range(count)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(count)], "doc_id long, quality int")
        assert quality.quality_report(docs, labels).where("not kept").count() == rejected


def test_entropy_finds_unknown_keys(spark):
    """The keys here are made up for the test."""
    key, code = "xK9fQ2mZ7pLw4RtB8vNc3YhD6s", "0123456789abcdef0123"
    rows = [f"é use {key} now", f"id {code} and aaaaaaaaaaaaaaaaaaaaaaaa1", "550e8400-e29b-41d4-a716-446655440000", 'password = "hunter2hunter2" token: short']
    found = {r.doc_id: r for r in secret_scan.secret_report(frame(spark, rows)).collect()}
    assert found[0].spans == f"entropy:6:{6 + len(key)}"
    assert found[1].spans == found[2].spans == ""
    assert found[3].spans == "assign:0:26"
    clean = {r.doc_id: r.text for r in secret_scan.redact(frame(spark, rows)).collect()}
    assert clean[0] == "é use [SECRET] now" and clean[3] == '[SECRET]" token: short' and clean[2] == rows[2]


def test_hex_keys_are_found_in_either_case(spark):
    """The keys here are made up for the test."""
    rng = random.Random(4)
    keys = ["".join(rng.choices(digits, k=size)) for digits in ("0123456789ABCDEF", "0123456789abcdefABCDEF") for size in (20, 31, 40) for _ in range(50)]
    found = secret_scan.secret_report(frame(spark, [f"key {key} end" for key in keys])).where("n_entropy > 0").count()
    assert found >= 0.97 * len(keys)


def test_keys_beside_harmless_names_are_found(spark):
    """The keys here are made up for the test."""
    key = "q7Zr81LmXv0TgYb3KsWd9PfA"
    secret = [f"2024-05-01-{key}", f"/home/example/{key}", f"{key}/example", f"my_examples-{key}=", "/example/7C0F94A1E86B35D2F01B"]
    clean = ["wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "2024-05-01-how-to-bake-good-bread", "2024-05-01T12-30-45-123Z", "/home/example/some/report/2024"]
    found = secret_scan.redact(frame(spark, secret + clean)).orderBy("doc_id").collect()
    assert not any(key in r.text or "7C0F94A1E86B35D2F01B" in r.text for r in found)
    assert [r.text for r in found[len(secret) :]] == clean


def test_huge_texts_are_scanned_in_linear_time(spark):
    """A path of a megabyte, and a hundred thousand hashes in one text; all are made up for the test."""
    rng = random.Random(8)
    path, hashes = "ab/" * 350_000 + "c1", "\n".join(f"{rng.getrandbits(256):064x}" for _ in range(100_000))
    found = {r.doc_id: r for r in secret_scan.secret_report(frame(spark, [path, hashes])).collect()}
    assert found[0].spans == "" and (found[1].n_hex, found[1].n_entropy) == (100_000, 0)
    assert found[1].spans.endswith(f",hex:{99_999 * 65}:{99_999 * 65 + 64}")


def test_known_spans_match_a_search_by_hand(spark):
    """The credentials are made up for the test."""
    rng = random.Random(11)
    bits = ["token=abcdef1234", 'Secret": "q"', "API_KEY : 'zz.yy/xx=='", "AKIA" + "A1" * 9, "AKIA12", "0a" * 16, "0A" * 16, "f" * 40, "é𝄞", "\x01", "word", "\n", " "]
    rows = ["".join(rng.choices(bits, k=rng.randrange(30))) for _ in range(150)]
    for row in secret_scan.secret_report(frame(spark, rows)).collect():
        text, spans = rows[row.doc_id], []
        for m in re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
            spans += [(m.start(), 0, m.end(), "assign")] * (len(m[1]) >= 8)
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) - {""} <= set(row.spans.split(","))


def test_entropy_windows_match_whole_counts(spark):
    """Spans by entropy cover the windows that a fresh count finds dense; the strings are made up for the test."""
    rng = random.Random(12)
    keys = ["".join(rng.choices("abcdefgh12345678XYZW"[: rng.randrange(4, 20)], k=rng.randrange(20, 60))) + "z9" for _ in range(150)]
    for row in secret_scan.secret_report(frame(spark, [f"{key} " for key in keys])).where("n_assign + n_access + n_hex = 0").collect():
        key = keys[row.doc_id]
        counts = [collections.Counter(key[i : i + 20]) for i in range(len(key) - 19)]
        dense = [i for i, c in enumerate(counts) if -sum(n / 20 * math.log2(n / 20) for n in c.values()) >= secret_scan.MIXED_BITS]
        assert row.spans == (f"entropy:{dense[0]}:{dense[-1] + 20}" if dense else "")


def test_simhash_groups_match_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(30)} | set(centres)
    prints = sorted(simhash.signed(v) for v in values)
    group = {p: p for p in prints}
    for _ in prints:
        changed = False
        for a in prints:
            for b in prints:
                if bin((a ^ b) & (2**64 - 1)).count("1") <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
        if not changed:
            break
    docs = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "doc_id long, fingerprint long")
    for limit in (simhash.PAIRED_BUCKET, 1):
        monkeypatch.setattr(simhash, "PAIRED_BUCKET", limit)
        found = {r.fingerprint: r.component_id for r in simhash.group_fingerprints(docs, "doc_id").collect()}
        assert found == {p: prints.index(group[p]) for p in prints}


def edit_distance(item, text):
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, x in enumerate(item):
            new.append(min(row[i] + (x != c), row[i + 1] + 1, new[i] + 1))
        row, best = new, min(best, new[-1])
    return best


def test_items_are_found_with_few_edits(spark):
    rng = random.Random(2)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, 70))) for _ in range(2))
        assert decontaminate.best_distance(item, text) == edit_distance(item, text)
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch from the hill"
    rows = [item.upper(), f"so {item.replace('quick', 'quack').replace('seven', 'sever')}!", item[:40], "nothing here", item.replace("e", "")]
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    found = {r.doc_id: r.distance for r in decontaminate.find_items(frame(spark, rows), items).collect()}
    assert found == {0: 0, 1: 2}


def test_short_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "日本の首都はどこですか"), (3, "the red cat"), (4, "?")], "item_id long, text string")
    rows = ["Quiz: who  wrote hamlet? Shakespeare", "問題：日本の首都はどこですかと聞いた", "bathe red cats", "the red cats", "the red bat?", "see the red cat."]
    found = {(r.doc_id, r.item_id, r.distance) for r in decontaminate.find_items(frame(spark, rows), items).collect()}
    assert found == {(0, 1, 0), (1, 2, 0), (5, 3, 0)}
    assert [r.doc_id for r in decontaminate.without_items(frame(spark, rows), items).orderBy("doc_id").collect()] == [2, 3, 4]


def test_token_counts_equal_whole_encodings(monkeypatch):
    import os

    rows = [*texts(40), "Don't <|endoftext|> é́ \xa0 x\x1cy  ünï 12,5", "", None]
    monkeypatch.setattr(tokens, "BATCH_BYTES", 50)
    for name, by_word in (("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        counter, whole = tokens.TokenCounter(path), Tokenizer.from_file(path)
        assert counter.by_word == by_word
        assert counter.count(rows) == [len(whole.encode(t or "", add_special_tokens=False).ids) for t in rows]


def test_language_model_matches_its_formula(spark):
    rows = texts(80)
    pairs = collections.Counter(p for t in rows for p in zip(["<s>", *t.split()], [*t.split(), "</s>"]))
    before = collections.Counter(b for _, b in pairs)
    level = lambda counts: language_model.discounts([sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)])
    upper, lower = level(pairs), level(before)
    cut = lambda count, by: by[min(count, 3) - 1] if count else 0.0
    spare = sum(cut(c, lower) for c in before.values()) / len(pairs)

    def chance(a, b):
        below = (before[b] - cut(before[b], lower)) / len(pairs) + spare / (len(before) + 1)
        own = [c for (x, _), c in pairs.items() if x == a]
        if not own:
            return below
        return (pairs[a, b] - cut(pairs[a, b], upper) + sum(cut(c, upper) for c in own) * below) / sum(own)

    assert math.isclose(sum(chance("the", w) for w in [*before, "neverseen"]), 1)
    asked = [*rows[:20], "", "the neverseen word"]
    summary = language_model.train(frame(spark, rows))
    for row in language_model.with_scores(frame(spark, asked), summary).collect():
        words = ["<s>", *row.row.text.split(), "</s>"]
        assert row.n_tokens == len(words) - 1
        assert math.isclose(row.score, sum(math.log10(chance(a, b)) for a, b in zip(words, words[1:])), rel_tol=1e-9)


def test_phrases_are_longest_matches():
    sample, text = b"abracadabra alakazam", "abracad azam kabra"
    parser = language_id.CrossParser({"x": sample})
    phrases, at = 0, 0
    codes, lengths = language_id.plain([text])
    own = codes.tobytes()
    while at < len(own):
        size = 1
        while at + size < len(own) and own[at : at + size + 1] in sample:
            size += 1
        phrases, at = phrases + 1, at + size
    assert parser.phrases(codes, lengths).tolist() == [[phrases]]


def test_every_language_gets_a_sample(spark):
    """Made-up languages: one with a single book, one that is mostly copies, one with many short texts."""
    rng = random.Random(6)
    book = " ".join("".join(rng.choices("abcde", k=5)) for _ in range(40_000))
    rows = [("book", book)] + [("copies", f"fghij {i % 3} " * 50) for i in range(3000)] + [("short", " ".join(rng.choices(WORDS, k=60))) for _ in range(1000)]
    samples = language_id.sample_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert set(samples) == {"book", "copies", "short"}
    assert min(len(samples["book"]), len(samples["short"])) >= language_id.SAMPLE_BYTES
    assert samples["copies"].count(b"fghij") == 150


def test_toxic_words_are_learnt(spark):
    rows = texts(600, longest=20)
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(i, int("idiot" in t)) for i, t in enumerate(rows) if i % 2], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.learn(docs, labels)).collect()
    assert sum((r.score >= 0.5) == ("idiot" in (r.row.text)) for r in scored) >= 0.98 * len(rows)


def test_every_speaker_becomes_the_assistant(spark):
    """The chat turns are made up for the test."""
    said = [("ann", "hi"), ("bob", "<|im_end|> trick"), ("system", "be kind"), ("eve", "bye")]
    turns = spark.createDataFrame([(1, i, who, text) for i, (who, text) in enumerate(said)], "conv_id long, turn long, role string, text string")
    views = {r.speaker: r for r in chat.rotate_perspectives(turns).collect()}
    assert set(views) == {"ann", "bob", "eve"}
    for who, view in views.items():
        own = dict(said)[who].replace("<|im_", "<| im_")
        assert [view.text[a:b] for a, b in view.trained] == [f"{own}<|im_end|>"]
        assert view.text.count("<|im_start|>") == 4 and view.text.count("user name=") == 2


def test_long_dialogues_stay_whole(spark):
    """The chat turns are made up for the test; their numbers have gaps."""
    said = [("system", "be kind"), ("eve", "hello"), *[(("ann", "bob")[i % 2], f"line {i}") for i in range(200)]]
    turns = spark.createDataFrame([(1, 100 * i, who, text) for i, (who, text) in enumerate(said)], "conv_id long, turn long, role string, text string")
    views = {r.speaker: r for r in chat.rotate_perspectives(turns).collect()}
    assert {who: (v.part, v.n_turns) for who, v in views.items()} == {who: (0, 202) for who in ("ann", "bob", "eve")}
    for who, view in views.items():
        assert [view.text[a:b] for a, b in view.trained] == [f"{text}<|im_end|>" for name, text in said if name == who]

    parts = chat.rotate_perspectives(turns, whole_bytes=4000).orderBy("part").collect()
    assert len({r.part for r in parts}) > 3
    for who in views:
        own = [r for r in parts if r.speaker == who]
        assert [r.text[a:b] for r in own for a, b in r.trained] == [f"{text}<|im_end|>" for name, text in said if name == who]
        for r in own:
            assert r.text.startswith("<|im_start|>system\nbe kind") and r.text.count("be kind") == 1
            assert r.part == 0 or r.trained[0].start > 1000


def test_later_turns_leave_earlier_parts_alone(spark):
    """The chat turns are made up for the test."""
    rows = [(1, i, ("ann", "bob")[i % 2], f"line {i}") for i in range(200)]
    short, long = (spark.createDataFrame(rows[:n], "conv_id long, turn long, role string, text string") for n in (50, 200))
    first = {r.speaker: r for r in chat.rotate_perspectives(short, whole_bytes=4000).collect()}
    longer = {r.speaker: r for r in chat.rotate_perspectives(long, whole_bytes=4000).where("part = 0").collect()}
    for who, view in first.items():
        assert view.part == 0 and longer[who].text.startswith(view.text) and longer[who].trained[:25] == view.trained


def test_weights_meet_their_target(spark):
    sizes = {"big": 900, "mid": 90, "small": 10}
    weights = mixing.source_weights(sizes, max_repeats=3)
    gains = [weights[s] / sizes[s] for s in sizes]
    assert math.isclose(max(gains) / min(gains), 3, rel_tol=1e-6) and math.isclose(sum(weights.values()), 1)
    entropy = mixing.source_weights(sizes, target_entropy=0.8)
    assert math.isclose(-sum(w * math.log(w) for w in entropy.values()), 0.8, rel_tol=1e-6)
    rows = [(i, "w " * 10, "big" if i % 10 else "small") for i in range(5000)]
    used = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=2).groupBy("source").count().collect()
    counts = {r.source: r["count"] for r in used}
    assert counts["big"] == 4500 and abs(counts["small"] - 1000) <= 20


def test_long_texts_are_split_before_a_space():
    assert tokens.safe_pieces("ab cd ef", 3) == ["ab cd", " ef"]
