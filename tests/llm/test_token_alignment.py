"""Token alignment against a slow restatement with the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rebatekit.llm import token_alignment

TEXTS = ["the quick brown fox", "the quick brown fox", None, "", " ", "  two  blanks \n\t tabs\r\n",
         "naïve Ünïcode — 漢字かな 🙂🙂", "<|endoftext|> and </s> are plain", "▁ is not a blank",
         "=" * 700 + " " * 300 + "a" * 500, "don't 12345 re-encode", "\u0000 nul", "Σας ΣΑΣ ﬁ ①",
         "word " * 3000]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def slow_groups(text, byte_file, piece_file):
    """Groups of (a ids, b ids), cut wherever tokens of both sides end."""
    left = Tokenizer.from_file(byte_file)
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    letters = {c: b for b, c in enumerate(token_alignment.ByteBpe(byte_file).letters)}
    if not text:
        return []
    a = [(i, bytes(letters[c] for c in left.id_to_token(i)))
         for i in left.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i)
          else right.id_to_piece(i).replace("▁", " ").encode()) for i in right.encode(text)]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        return []
    ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups, begin = [], 0
    for cut in cuts:
        groups.append(tuple([i for (i, _), end in zip(side, stops, strict=True)
                             if begin < end <= cut]
                            for side, stops in zip((a, b), ends, strict=True)))
        begin = cut
    return groups


def test_alignment_equals_slow_restatement(spark, documents, files):
    docs = documents(TEXTS, n_links=["x"] * len(TEXTS), row=[None] * len(TEXTS)).repartition(3)
    got = {r.doc_id: r for r in token_alignment.align_documents(docs, *files).collect()}
    groups = [slow_groups(text, *files) for text in TEXTS]
    links = [Counter((a, b) for left, right in found for a in left for b in right)
             for found in groups]
    counts = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    assert len(got) == len(TEXTS) and not groups[8]
    for i, found in enumerate(groups):
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in found)
        assert tuple(got[i]) == (
            i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found),
            links[i].total(), sum(n for p, n in links[i].items() if counts[p] == highest[p[0]]),
            sum(n * counts[p] for p, n in links[i].items()),
            hashlib.sha256(written.encode()).hexdigest() if found else ""), TEXTS[i]


def test_tokens_and_their_groups(spark, documents, files):
    docs = documents(["alignment of tokenizers", "alignment", ""])
    for row in token_alignment.aligned_texts(docs, *files).collect():
        text = ["alignment of tokenizers", "alignment", ""][row.doc_id]
        pairs = [([i for i, g in zip(row.a_ids, row.a_groups, strict=True) if g == k],
                  [i for i, g in zip(row.b_ids, row.b_groups, strict=True) if g == k])
                 for k in range(row.n_groups)]
        assert pairs == slow_groups(text, *files)


def test_repeated_and_missing_ids_and_empty_tables(spark, files):
    rows = spark.createDataFrame([(1, "same"), (1, "same"), (None, "same")],
                                 "doc_id long, text string")
    found = token_alignment.align_documents(rows, *files)
    assert [r.n_links for r in found.collect()].count(0) == 0 and found.count() == 3
    assert {r.count_sum / r.n_links for r in found.collect()} == {3.0}
    assert token_alignment.align_documents(rows.limit(0), *files).collect() == []
