"""Toxicity of texts by weak supervision.

Many voters read a text: lexicons of words and word stems that marked texts use
far more than others, and patterns of shouting. A generative label model
estimates from their agreement alone how often each voter is right, and how
strongly voters repeat each other, so that copies of one opinion count once.
Its posterior labels train a linear classifier on single terms, which scores
every text.

Learning uses a bounded sample of labelled rows; scoring reads every text whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatekit.sources.tables import durable_checkpoint

from . import segments, tasks

#: Labelled rows that are read for learning; more are sampled evenly by id.
SAMPLE_ROWS = 20_000
#: Terms the voters and the classifier know, and how many labelled texts must hold one.
TERMS, LEAST_TEXTS = 480, 3
#: Lexicons that the terms are dealt to.
LEXICONS = 24
#: Penalty on the squared weights of the classifier; it keeps chance terms small.
RIDGE = 2e-4
#: Letters of a word stem.
STEM = 4
CUTOFF = 0.3
FOLDS, HELD_OUT = 4, 2
#: Pattern voters: share of capitals, exclamation marks and repeated signs in a text.
PATTERNS = 3


def terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and stems of words, and where each text's begin."""
    block = segments.Block(texts)
    letter = block.classes() == segments.LETTER
    segments.lower_ascii(block)
    starts, stops = segments.runs(letter)
    stems = np.minimum(stops, starts + STEM)
    both = np.column_stack((block.hashes(starts, stops),
                            block.hashes(starts, stems) ^ np.uint64(0x5BD1E995))).reshape(-1)
    return both, 2 * block.owners(starts)


def pattern_votes(texts: list[str]) -> np.ndarray:
    """Votes of the pattern voters, one row for each text."""
    def share(text: str, count: int) -> float:
        return count / (len(text) or 1)

    return np.array([(share(t, sum(map(str.isupper, t))) > 0.3,
                      share(t, t.count("!")) > 0.02,
                      "!!!" in t or "?!" in t) for t in texts], bool).reshape(len(texts), PATTERNS)


class LabelModel:
    """Two-class latent model of binary votes, fitted by expectation maximisation.

    ``marks`` are the labels people gave. They set where the estimates of each
    voter's hits and false alarms start, and weigh in like ``RECORD`` more votes;
    the rest comes from how the voters agree.
    """

    RECORD = 200.0

    def __init__(self, votes: np.ndarray, marks: np.ndarray):
        self.prior = min(max(marks.mean(), 1e-3), 0.5)
        first_hit = (marks @ votes + 0.5) / (marks.sum() + 1)
        first_alarm = ((1 - marks) @ votes + 0.05) / ((1 - marks).sum() + 1)
        self.hit, self.alarm = first_hit, first_alarm
        self.weight = np.ones(votes.shape[1])
        for _ in range(15):
            belief = self.posterior(votes)
            toxic, clean = belief.sum(), (1 - belief).sum()
            self.hit = (belief @ votes + self.RECORD * first_hit) / (toxic + self.RECORD)
            self.alarm = ((1 - belief) @ votes + self.RECORD * first_alarm) / (clean + self.RECORD)
            # Correlation that the class does not explain: such voters share one say.
            rest = votes - np.outer(belief, self.hit) - np.outer(1 - belief, self.alarm)
            size = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
            related = np.clip((rest.T @ rest) / np.outer(size, size), 0, 1)
            np.fill_diagonal(related, 0)
            self.weight = 1 / (1 + np.where(related > 0.2, related, 0).sum(axis=1))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        for_, against = np.log(self.hit / self.alarm), np.log((1 - self.hit) / (1 - self.alarm))
        odds = np.log(self.prior / (1 - self.prior)) + (
            votes * for_ + (1 - votes) * against) @ self.weight
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_linear(rows: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression with a small ridge, by accelerated gradient steps."""
    # Most texts hold no term at all; together they count as one weighted row.
    some = rows.any(axis=1)
    share = np.append(np.ones(some.sum()), (~some).sum()) / len(rows)
    labels = np.append(labels[some], labels[~some].mean() if (~some).any() else 0)
    rows = np.vstack((rows[some], np.zeros((1, rows.shape[1]), rows.dtype)))
    weights, bias = np.zeros(rows.shape[1]), 0.0
    ahead, ahead_bias = weights, bias
    rate = 4.0 / (share @ (rows.sum(axis=1) + 1) ** 2) ** 0.5
    for step in range(1500):
        guess = 1 / (1 + np.exp(-np.clip(rows @ ahead + ahead_bias, -30, 30)))
        off = (guess - labels) * share
        new = ahead - rate * (off @ rows + RIDGE * ahead)
        new_bias = ahead_bias - rate * off.sum()
        speed = step / (step + 3)
        ahead, ahead_bias = new + speed * (new - weights), new_bias + speed * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


class ToxicityModel:
    """Terms with weights, as a linear classifier of whole texts."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray, bias: float):
        self.keys, self.weights, self.bias = keys, weights, bias

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic; every known term counts once."""
        return 1 / (1 + np.exp(-np.clip(
            presence(self.keys, texts) @ self.weights + self.bias, -30, 30)))


def presence(keys: np.ndarray, texts: list[str]) -> np.ndarray:
    """Which of the sorted term hashes each text holds, and the pattern votes after them."""
    hashes, bounds = terms(texts)
    held = np.zeros((len(texts), len(keys) + PATTERNS), np.float32)
    if len(keys):
        at = segments.HashIndex(keys).find(hashes)
        known = np.flatnonzero(at >= 0)
        held[np.searchsorted(bounds, known, side="right") - 1, at[known]] = 1
    held[:, len(keys):] = pattern_votes(texts)
    return held


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Model from texts ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``; 1 marks a toxic one.

    About ``SAMPLE_ROWS`` labels are used at most. Rows with a null label or text
    teach nothing. Without any toxic row every text scores near 0.
    """
    tasks.ship_package(docs.sparkSession)
    labels = labels.where("toxic is not null and doc_id is not null")
    share = min(1.0, SAMPLE_ROWS / max(1, labels.count()))
    sample = labels.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < int(share * 1_000_003) + 1)
    # The sample keeps its size however many labels there are, so the texts need no shuffle.
    rows = durable_checkpoint(
        docs.select("doc_id", F.col("text").cast("string")).where("text is not null")
        .join(F.broadcast(sample.select("doc_id", F.col("toxic").cast("int"))), "doc_id"),
        "labelled-texts")

    def count(batches):
        for batch in batches:
            for block in tasks.text_blocks(batch):
                hashes, bounds = terms(tasks.texts_of(block))
                toxic = np.array(block.column("toxic").to_pylist()) == 1
                each = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                marks = np.repeat(toxic, [len(x) for x in each])
                keys, inverse = np.unique(np.concatenate(each), return_inverse=True)
                yield pa.RecordBatch.from_pydict({
                    "key": keys.view(np.int64), "toxic": np.bincount(inverse[marks], minlength=len(keys)),
                    "texts": np.bincount(inverse, minlength=len(keys))})

    counts = rows.select("text", "toxic").mapInArrow(count, "key long, toxic long, texts long")
    counts = counts.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    size, marked = rows.agg(F.count("*"), F.sum(F.expr("int(toxic = 1)"))).first()
    marked = marked or 0
    # How much more often toxic texts hold the term, in logarithms.
    lift = F.log((F.col("toxic") + 0.5) / (marked + 1)) - F.log(
        (F.col("texts") - F.col("toxic") + 0.5) / (size - marked + 1))
    spread = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("texts") - F.col("toxic") + 0.5))
    known = (counts.where(F.col("toxic") >= LEAST_TEXTS).withColumn("lift", lift).where("lift > 3")
             .orderBy(F.desc(F.col("lift") / spread), "key").limit(TERMS).toPandas())
    order = np.argsort(known["key"].to_numpy(np.int64).view(np.uint64))
    keys = known["key"].to_numpy(np.int64).view(np.uint64)[order]
    lexicon = np.arange(len(known))[order] % LEXICONS  # dealt by rank, so all are about as good

    found = F.arrow_udf(_held_terms(keys), "array<int>")
    held = rows.select(found("text").alias("held"), "toxic").toPandas()
    table = np.zeros((len(held), len(keys) + PATTERNS), np.float32)
    for row, at in zip(table, held["held"], strict=True):
        row[np.asarray(at, int)] = 1
    if not marked:
        return ToxicityModel(keys[:0], np.zeros(PATTERNS), -10.0)
    votes = np.zeros((len(held), LEXICONS + PATTERNS))
    for voter in range(LEXICONS):
        votes[:, voter] = table[:, :len(keys)][:, lexicon == voter].any(axis=1)
    votes[:, LEXICONS:] = table[:, len(keys):]
    belief = LabelModel(votes, held["toxic"].to_numpy() == 1).posterior(votes)
    weights, bias = fit_linear(table, belief)
    return ToxicityModel(keys, weights, bias)


def _held_terms(keys: np.ndarray):
    def column(text: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text], ["text"])
        held = [np.flatnonzero(row).astype(np.int32) for block in tasks.text_blocks(batch)
                for row in presence(keys, tasks.texts_of(block))]
        return pa.array(held, pa.list_(pa.int32()))

    return column


def toxicity(model: ToxicityModel):
    """Column function: the score of a text, from 0 to 1. A null text reads as empty."""
    return tasks.text_function("double", lambda texts: pa.array(
        model.score([text or "" for text in texts]).astype(float), pa.float64()))


def learn_from_tables(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Model from the stored labels, leaving out the held-out fold."""
    labels = tasks.read_documents(spark, tables_dir, "labels").select("doc_id", "toxic")
    labels = labels.where(tasks.fold_bucket("doc_id", FOLDS) != HELD_OUT)
    docs = tasks.read_documents(spark, tables_dir).select("doc_id", "text")
    return learn(docs, labels)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows that score ``CUTOFF`` or more; all columns stay."""
    return docs.where(toxicity(model)(F.col("text").cast("string")) < CUTOFF)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every stored document."""
    score = toxicity(learn_from_tables(spark, tables_dir))
    docs = tasks.read_documents(spark, tables_dir)
    return docs.select(
        "doc_id", (tasks.fold_bucket("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= CUTOFF).cast("int"))
