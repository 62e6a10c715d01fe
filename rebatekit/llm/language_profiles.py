"""Language of a text by the rank order of its most frequent letter sequences.

Each language has a profile: its most frequent sequences of one to three
letters, by rank. A text's own ranking is compared with every profile: a
sequence counts by how many places it is off, and fully if the profile lacks
it. The language with the smallest sum is the nearest.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import segments, tasks

#: Sequences in a profile.
PROFILE = 300
UNKNOWN = "und"
#: Folds of documents; this one takes no part in learning.
FOLDS, HELD_OUT = 4, 2


@functools.cache
def lower_codes() -> np.ndarray:
    """The lower-case form of each code point, where that is a single one."""
    return np.array([ord(low) if len(low := chr(c).lower()) == 1 else c
                     for c in range(0x110000)], np.uint32)


def letter_sequences(texts: list[str]) -> Iterator[np.ndarray]:
    """For each text the codes of all its sequences of one to three characters.

    A run of anything but letters reads as one blank; sequences of blanks alone are left out.
    """
    block = segments.Block(texts)
    letter = block.classes() == segments.LETTER
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[block.begins] |= True  # a blank stands before each text's first word
    codes = np.where(letter, lower_codes()[block.codes], ord(" "))[keep].astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(keep)))
    for begin, end in zip(ends[block.begins], ends[block.ends + 1], strict=True):
        one = codes[begin:end]
        two = one[:-1] | one[1:] << 21
        yield np.concatenate((one[one != 32], two, two[:-1] | one[2:] << 42))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequence counts by language of one partition."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, inverse = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(inverse, np.concatenate([n for _, n in parts])).astype(np.int64)

    for batch in batches:
        for block in tasks.text_blocks(batch):
            own: dict[str, list[np.ndarray]] = {}
            for lang, keys in zip(block.column("lang").to_pylist(),
                                  letter_sequences(tasks.texts_of(block)), strict=True):
                own.setdefault(lang, []).append(keys)
            for lang, keys in own.items():
                parts = held.setdefault(lang, [])
                parts.append(np.unique(np.concatenate(keys), return_counts=True))
                if len(parts) == 32:
                    held[lang] = [merge(parts)]
    for lang, parts in held.items():
        keys, counts = merge(parts)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(keys), pa.string()),
                                          "key": keys, "n": counts})


def learn_profiles(docs: DataFrame) -> DataFrame:
    """``lang, key, place`` of each language's ``PROFILE`` most frequent sequences.

    Rows whose ``lang`` or ``text`` is null teach nothing.
    """
    tasks.ship_package(docs.sparkSession)
    rows = docs.where("lang is not null and text is not null").select(
        F.col("lang").cast("string"), F.col("text").cast("string"))
    counts = rows.mapInArrow(_count, "lang string, key long, n long").groupBy("lang", "key").agg(
        F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "key")
    return counts.withColumn("place", F.row_number().over(order) - 1).where(
        F.col("place") < PROFILE).select("lang", "key", "place")


def predict_language(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs``.

    ``score`` is 1 when the text ranks as the profile does and 0 when they
    share nothing. Equally near languages go by name. A text that is null or has no
    letter, and every text if there is no profile, gets ``und`` and 0.
    """
    tasks.ship_package(docs.sparkSession)
    # A few hundred rows for each language.
    learned = profiles.toPandas().sort_values("lang")
    langs = sorted(learned["lang"].unique())
    keys = np.unique(learned["key"].to_numpy(np.int64))
    places = np.full((len(langs), len(keys) + 1), PROFILE, np.int64)
    places[np.searchsorted(langs, learned["lang"]) if langs else [],
           np.searchsorted(keys, learned["key"])] = learned["place"]
    expected = np.where(places < PROFILE, places, 10 * PROFILE)

    def predict(texts: list[str | None]) -> pa.Array:
        names, scores = [], []
        for sequences in letter_sequences([text or "" for text in texts]):
            found, counts = np.unique(sequences, return_counts=True)
            if not langs or not (found >= 1 << 21).any() and not len(found[found != 32]):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            top = found[np.argsort(-counts, kind="stable")[:PROFILE]]
            at = np.minimum(np.searchsorted(keys, top), len(keys) - 1)
            at[keys[at] != top] = len(keys)
            off = np.minimum(np.abs(expected[:, at] - np.arange(len(top))), PROFILE).sum(axis=1)
            best = int(off.argmin())
            names.append(langs[best])
            scores.append(1 - off[best] / (PROFILE * len(top)))
        return tasks.fields(lang_pred=pa.array(names, pa.string()),
                            score=pa.array(scores, pa.float64()))

    guess = tasks.text_function("lang_pred string, score double", predict)
    return docs.select("doc_id", guess(F.col("text").cast("string")).alias("p")).select(
        "doc_id", "p.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every stored document, learned from all folds but the held-out one."""
    docs = tasks.read_documents(spark, tables_dir)
    held_out = tasks.fold_bucket("doc_id", FOLDS) == HELD_OUT
    found = predict_language(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
