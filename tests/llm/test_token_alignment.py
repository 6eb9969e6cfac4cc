"""Token alignment against whole encodings and a search for overlaps by hand."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from verdure.llm import token_alignment as T

ROWS = [
    "the stone walks quickly over paper-light", "Don't <|endoftext|> </s> <0x41> stop", "a  b\t\tc\n\n d ", " ", "é́ ﬁ 日本語のテキスト 👍🏽 ok",
    "x" * 3000, "12,345.67 unbelievably", "", None, "the stone walks", "the stone walks", "\x00 a\x01b", "▁ under ▁score",
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def overlaps(text, paths):
    """(A ids, B ids, groups, links) of one text, each token compared with each."""
    a_tokens, b_tokens = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a_tokens.encode_special_tokens = True
    if not text:
        return None
    whole, byte = f" {text}".encode(), T.byte_of_character()
    a = [(i, bytes(byte[c] for c in a_tokens.id_to_token(i))) for i in a_tokens.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if b_tokens.is_byte(i) else p.replace("▁", " ").encode()) for i in b_tokens.encode(text) for p in [b_tokens.id_to_piece(i)]]
    if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
        return None
    spans = lambda tokens: [(i, sum(len(t) for _, t in tokens[:k]), sum(len(t) for _, t in tokens[: k + 1])) for k, (i, _) in enumerate(tokens)]
    a, b = spans(a), spans(b)
    links = [(i, j) for i, s, e in a for j, u, v in b if s < v and u < e]
    groups, start = [], 0
    for end in sorted({e for _, _, e in a} & {e for _, _, e in b}):
        part = lambda tokens: ",".join(str(i) for i, s, e in tokens if start <= s and e <= end)
        groups.append(f"{part(a)}|{part(b)}")
        start = end
    return a, b, groups, links


def test_figures_match_a_comparison_of_all_tokens(spark, paths):
    rng = random.Random(1)
    rows = ROWS + ["".join(rng.choices("ab cDé.,'\n1 ", k=rng.randrange(80))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    found = [overlaps(text, paths) for text in rows]
    counts = collections.Counter(link for own in found if own for link in own[3])
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for hashed in (False, True):
        slices = T.align_texts(docs, *paths, hashed=hashed)
        rows_found = T.with_counts(slices, T.write_pairs(T.count_pairs(slices))).collect()
        assert sorted(row.id for row in rows_found) == list(range(len(rows)))
        for row in rows_found:
            own = found[row.id]
            if own is None:
                assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups) == (0, 0, 0, 0, 0, 0, "")
                continue
            a, b, groups, links = own
            listed = ";".join(groups)
            assert row.groups == (hashlib.sha256(listed.encode()).hexdigest() if hashed else listed)
            assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links))
            assert row.n_best == sum(counts[link] == most[link[1]] for link in links)
            assert row.count_sum == sum(counts[link] for link in links)


def test_pointers_reach_the_end_of_long_chains():
    """Cuts that meet only at the end make one group of all tokens."""
    a, b = np.append(np.arange(2, 4001, 2), 4001), np.append(np.arange(1, 4001, 2), 4001)
    of_a, of_b = T.terminals(a, b)
    assert set(of_a) == set(of_b) == {len(b) - 1}


def test_empty_tables_and_clashing_names(spark, paths):
    schema = "doc_id long, text string, n_a long, row int, docs string"
    for rows, expected in ([], []), ([(1, "some text", 5, 6, "x"), (None, None, None, None, None)], [(0, 0), (2, 2)]):
        slices = T.align_texts(spark.createDataFrame(rows, schema), *paths)
        found = T.with_counts(slices, T.write_pairs(T.count_pairs(slices))).collect()
        assert sorted((r.n_a, r.count_sum) for r in found) == expected
