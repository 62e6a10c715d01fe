"""Encoders against the libraries whose vocabularies they read, on odd and random texts."""

from __future__ import annotations

import hashlib
import io
import os
import random
import zlib

import numpy as np
import pytest

from rebatekit.llm import token_counts, token_files, word_bpe

tokenizers = pytest.importorskip("tokenizers")
sentencepiece = pytest.importorskip("sentencepiece")

FOLDER = os.environ["TOKENIZER_DIR"]
LETTERS = "abcsStredvelmd''  \n\t012٣½.,!?<|éÉßİΣσ中文한🙂́ _-–▁"


def odd_texts(count: int = 1500) -> list[str]:
    rng = random.Random(3)
    made = ["".join(rng.choices(LETTERS, k=rng.randint(0, 60))) for _ in range(count)]
    return ["", " ", "\n\n a", "it's 'tis ''s 's't", "a<|endoftext|>b <|startoftext|>", "ΑΣ ΑΣΑ",
            "<s>a</s>", "\x00a", "x" * 5000, " " * 40 + "a", *made]


def test_word_bpe_equals_library():
    path = word_bpe.vocabulary_path(FOLDER)
    coder, library = word_bpe.load(path), tokenizers.Tokenizer.from_file(path)
    texts = odd_texts()
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == wanted, text
        assert coder.decode(ids) == library.decode(wanted, skip_special_tokens=False)


def test_byte_bpe_equals_library():
    coder = token_files.load(f"{FOLDER}/byte_bpe_50k.json")
    texts = odd_texts()
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert ids.tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_prefix_counts_equal_library_at_every_prefix():
    path = f"{FOLDER}/piece_bpe_32k.model"
    counter = token_counts.load(path)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = odd_texts(300)
    totals, fitting = counter.count(texts, 4)
    for text, total, fits, counts in zip(texts, totals, fitting, counter.prefixes(texts),
                                         strict=True):
        assert total == len(library.encode(text))
        if len(text) <= 60:
            wanted = [len(library.encode(text[:i + 1])) for i in range(len(text))]
            assert counts.tolist() == wanted, text
            assert fits == max([0] + [i + 1 for i, n in enumerate(wanted) if n <= 4])


def test_blocks_of_token_files_round_trip():
    rng = np.random.default_rng(1)
    documents = [rng.integers(0, 70_000, n) for n in (0, 1, 3, 5000)]
    documents.append(np.arange(70_000))  # ranks that need three bytes
    stored = io.BytesIO(token_files.pack([5, 6, 7, 8, 9], documents) + token_files.pack([], []))
    (ids, lengths, found), empty = token_files.unpack(stored)
    assert ids.tolist() == [5, 6, 7, 8, 9] and lengths.tolist() == [0, 1, 3, 5000, 70_000]
    assert (found == np.concatenate(documents)).all() and not len(empty[2])


def test_token_files_hold_all_documents_in_order(spark, documents, tmp_path):
    path = f"{FOLDER}/byte_bpe_50k.json"
    texts = ["one two", None, "", "three " * 50, "one two"]
    folder = f"file://{tmp_path}/ids"
    files = token_files.write_token_files(documents(texts).repartition(3), path, 2, folder)
    rows = sorted(token_files.read_token_files(files, folder).collect())
    library, start = tokenizers.Tokenizer.from_file(path), 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*library.encode(text or "").ids, 2]
        data = np.array(ids, "<u4").tobytes()
        assert row[1:] == (start, len(ids), zlib.crc32(data))
        start += len(ids)


def test_encoding_query_columns(documents):
    path = word_bpe.vocabulary_path(FOLDER)
    rows = word_bpe.encode_documents(documents([None, "Hello"], ids=["x", "y"]), path, True).collect()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(rows[0]) == (0, 0, nothing, nothing, [])
    assert rows[1].n_tokens == len(rows[1].ids) == 1
    assert rows[1].decoded_sha256 == hashlib.sha256(b"hello</w>").hexdigest()


def test_empty_tables(documents):
    empty = documents([])
    assert token_counts.count_tokens(empty, f"{FOLDER}/piece_bpe_32k.model").collect() == []
    assert word_bpe.encode_documents(empty, word_bpe.vocabulary_path(FOLDER)).collect() == []
