"""Class-based bigram language model (Brown et al.) and text scores.

Words are put into classes by exchange: each moves to the class where the
likelihood of neighbouring classes is greatest, until that gains little. A text's
probability is the product of class transitions and of each word's share in its
class. Every word that occurs ``LEAST_COUNT`` times has a class of its own choice,
so the clustered vocabulary grows with the training text; a rarer word takes the
class of its last two characters.

The most frequent words are exchanged one by one, which gives the classes their
start. Then many words choose at once, and at last all of them. A word chooses by
the classes of its neighbours. Those come from a table of bounded size that every
task holds: a frequent neighbour counts by its own class, any other by its
ending's. So only the choosing word itself, of which there may be any number, moves
between tasks, once for each pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebatekit.sources.tables import durable_checkpoint

from . import segments, tasks

#: Occurrences from which a word is clustered by itself.
LEAST_COUNT = 5
#: Words exchanged one by one for the start, endings for rare words, and classes.
FREQUENT, ENDINGS, CLASSES = 1024, 256, 48
#: Words whose own classes tell their neighbours' classes.
CONTEXT_WORDS = 500_000
#: Words whose counts are sent to the tasks that score texts.
SENT_WORDS = 500_000
#: Rounds of exchange one by one, and of all context words at once.
ROUNDS, CONTEXT_ROUNDS = 8, 1
#: Words whose neighbours a task counts at once.
PAIR_TOKENS = 1 << 21
#: Taken from each rare word's count and given to unseen words.
DISCOUNT = 0.5
#: Weight of the plain class frequencies in each transition.
SMOOTHING = 20.0
FOLDS, HELD_OUT = 7, 2

#: Stands for the end of a text, which also precedes its first word.
END_WORD = np.uint64(1)
#: The words from here on, one for each ending, stand for words that are not told apart.
OTHERS = 2


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, each word's ending, and where texts begin.

    A word is a run of characters other than blanks, tabs and line ends, with A
    to Z read as lower case.
    """
    block = segments.Block(texts)
    segments.lower_ascii(block)
    codes = block.codes
    inside = (codes != 32) & ((codes < 9) | (codes > 13))
    inside[block.ends] = False
    starts, stops = segments.runs(inside)
    bounds = block.owners(starts)
    hashes = np.insert(block.hashes(starts, stops), bounds[1:], END_WORD)
    endings = block.hashes(np.maximum(starts, stops - 2), stops) % np.uint64(ENDINGS)
    return (hashes, np.insert(endings.astype(np.int64), bounds[1:], 0),
            bounds + np.arange(len(bounds)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, endings, counts = (np.concatenate(x) for x in zip(*held, strict=True))
        found, first, inverse = np.unique(words, return_index=True, return_inverse=True)
        return found, endings[first], np.bincount(inverse, counts).astype(np.int64)

    def rows() -> pa.RecordBatch:
        words, endings, counts = merged()
        return pa.RecordBatch.from_pydict({"word": words.view(np.int64), "ending": endings,
                                           "n": counts})

    for batch in batches:
        for block in tasks.text_blocks(batch):
            words, endings, _ = tokens(tasks.texts_of(block))
            found, first, counts = np.unique(words, return_index=True, return_counts=True)
            held.append((found, endings[first], counts))
            if len(held) == 16:
                held[:] = [merged()]
                if len(held[0][0]) > 1_000_000:
                    yield rows()
                    held.clear()
    if held:
        yield rows()


def count_words(docs: DataFrame) -> DataFrame:
    """``word, ending, n`` over all texts, ends included."""
    counted = docs.select(F.col("text").cast("string")).mapInArrow(
        _count_words, "word long, ending long, n long")
    return durable_checkpoint(counted.groupBy("word").agg(
        F.first("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")


def _at_least(counts: DataFrame, words: int) -> float:
    """A count that at most so many words reach."""
    steps = counts.groupBy(F.floor(F.log2("n") * 16).alias("step")).count().orderBy(
        F.desc("step")).collect()
    total, lowest = 0, float("inf")
    for step, size in steps:
        total += size
        if total > words:
            break
        lowest = 2 ** (step / 16)
    return lowest


def exchange(pairs: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """Class of each unit, from how often each pair of units is adjacent."""
    units = len(pairs)
    order = np.argsort(-pairs.sum(axis=1), kind="stable")
    member = np.empty(units, np.int64)
    member[order] = np.arange(units) % classes
    onehot = np.eye(classes)

    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    table = onehot[member].T @ pairs @ onehot[member]
    for _ in range(rounds):
        moved = 0
        for unit in order:
            own = pairs[unit, unit]
            after = np.bincount(member, pairs[unit], classes)
            before = np.bincount(member, pairs[:, unit], classes)
            home = member[unit]
            after[home] -= own
            before[home] -= own
            table[home] -= after
            table[:, home] -= before
            table[home, home] -= own
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            change = (gain(table + after) - gain(table)).sum(axis=1) + (
                gain(table.T + before) - gain(table.T)).sum(axis=1)
            corner = np.diag(table)  # there all of a class's pairs with itself meet
            change += gain(corner + after + before + own) + gain(corner)
            change -= gain(corner + after) + gain(corner + before)
            change -= gain(rows + after.sum() + own) - gain(rows)
            change -= gain(columns + before.sum() + own) - gain(columns)
            best = int(change.argmax())
            member[unit] = best
            moved += best != home
            table[best] += after
            table[:, best] += before
            table[best, best] += own
        if moved * 200 < units:
            break
    return member


@dataclass
class Classes:
    """The class of each frequent word, and of each ending for all others."""

    words: np.ndarray
    own: np.ndarray
    endings: np.ndarray

    def places(self, words: np.ndarray) -> np.ndarray:
        """Each word's place among the frequent ones or -1."""
        if not hasattr(self, "index"):
            self.index = segments.HashIndex(self.words)
        return self.index.find(words)

    def of(self, places: np.ndarray, endings: np.ndarray) -> np.ndarray:
        return np.where(places >= 0, np.append(self.own, 0)[places], self.endings[endings])


def count_transitions(docs: DataFrame, classes: Classes, size: int) -> np.ndarray:
    """How often each of ``size`` classes follows each other one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size * size, np.int64)
        for batch in batches:
            for block in tasks.text_blocks(batch):
                words, endings, _ = tokens(tasks.texts_of(block))
                own = classes.of(classes.places(words), endings)
                # The last word is an end, as before the first.
                pair, n = np.unique(np.roll(own, 1) * size + own, return_counts=True)
                table[pair] += n
        held = np.flatnonzero(table)
        yield pa.RecordBatch.from_pydict({"pair": held, "n": table[held]})

    found = docs.select(F.col("text").cast("string")).mapInArrow(count, "pair long, n long").groupBy(
        "pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size)
    table[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return table.reshape(size, size)


def count_neighbours(docs: DataFrame, classes: Classes, frequent_only: bool) -> DataFrame:
    """``word, ending, own, size, near``: how often each word has a neighbour of each class.

    ``own`` is the word's class so far.    ``near`` holds a number and its count: the class of the next word, or ``CLASSES``
    and the class of the previous one. ``frequent_only`` keeps the words of ``classes``
    apart; of the others, those with one ending count together as the word ``OTHERS`` + ending.
    """
    sides = 2 * CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def rows() -> pa.RecordBatch:
            words, codes, after, before = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            found, first, place = np.unique(words, return_index=True, return_inverse=True)
            place *= sides
            keys, n = np.unique(np.concatenate((place + after, place + CLASSES + before)),
                                return_counts=True)
            place, near = np.divmod(keys, sides)
            return pa.RecordBatch.from_pydict({
                "word": found[place].view(np.int64),
                "spot": (codes[first][place] * sides + near).astype(np.int32),
                "n": n.astype(np.int32)})

        for batch in batches:
            for block in tasks.text_blocks(batch):
                words, endings, _ = tokens(tasks.texts_of(block))
                places = classes.places(words)
                own = classes.of(places, endings)
                if frequent_only:
                    words = np.where(places >= 0, words, endings.astype(np.uint64) + np.uint64(OTHERS))
                small = own.astype(np.int16)
                held.append((words, (endings * CLASSES + own).astype(np.int32),
                             np.roll(small, -1), np.roll(small, 1)))
                if sum(len(x[0]) for x in held) >= PAIR_TOKENS:
                    yield rows()
        if held:
            yield rows()

    counted = docs.select(F.col("text").cast("string")).mapInArrow(
        count, "word long, spot int, n int").repartition("word")
    near = F.struct((F.col("spot") % sides).alias("near"), F.col("n").cast("int").alias("n"))
    code = F.expr(f"first(spot div {sides})").cast("int")
    return durable_checkpoint(
        counted.groupBy("word", "spot").agg(F.sum("n").alias("n")).groupBy("word").agg(
            F.floor(code / CLASSES).cast("int").alias("ending"), (code % CLASSES).alias("own"),
            F.sum(F.when(F.col("spot") % sides < CLASSES, F.col("n"))).alias("size"),
            F.collect_list(near).alias("near")), "word-neighbours")


def choose_classes(words: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``word, ending, size, class``: the class that suits each word's neighbours best.

    It is null for rare words. Also the class of each ending, which rare words choose together.
    """
    table = np.zeros((CLASSES, CLASSES))
    for row in words.select("own", F.explode("near").alias("near")).groupBy("own", "near.near").agg(
            F.sum("near.n").alias("n")).collect():
        at = (row.own, row.near) if row.near < CLASSES else (row.near - CLASSES, row.own)
        table[at] += row.n / 2  # each transition is seen from both sides
    after = np.log(table + 1) - np.log(table.sum(axis=1, keepdims=True) + CLASSES)
    before = np.log(table + 1) - np.log(table.sum(axis=0) + CLASSES)
    gains = np.vstack((after.T, before))  # by class of the next and of the previous word

    @F.arrow_udf("int")
    def best(near: pa.Array) -> pa.Array:
        each, rows = near.flatten(), np.repeat(np.arange(len(near)), near.value_lengths())
        spots = rows * len(gains) + each.field("near").to_numpy()
        held = np.bincount(spots, each.field("n").to_numpy(), len(near) * len(gains))
        return pa.array((held.reshape(-1, len(gains)) @ gains).argmax(axis=1), pa.int32())

    # The end of a text is a word of its own, however rare.
    clustered = (F.col("word") == int(END_WORD)) | (F.col("size") >= LEAST_COUNT) & ~F.col(
        "word").between(OTHERS, OTHERS + ENDINGS - 1)
    near_endings = np.zeros((ENDINGS, len(gains)))
    for row in words.where(~clustered).select("ending", F.explode("near").alias("near")).groupBy(
            "ending", "near.near").agg(F.sum("near.n").alias("n")).collect():
        near_endings[row.ending, row.near] = row.n
    near_endings[near_endings.sum(axis=1) == 0] = near_endings.sum(axis=0)
    return durable_checkpoint(words.withColumn("class", best("near")).select(
        "word", "ending", "size", F.when(clustered, F.col("class")).alias("class")),
        "word-classes"), (near_endings @ gains).argmax(axis=1)


def cluster(docs: DataFrame, counts: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """``word, ending, size, class`` of all words, each ending's class, and class transitions."""
    lowest = max(LEAST_COUNT, _at_least(counts, CONTEXT_WORDS))
    frequent = counts.where((F.col("n") >= lowest) | (F.col("word") == int(END_WORD))).orderBy(
        F.desc("n"), "word").select("word", "ending").toArrow()
    context = frequent.column("word").to_numpy().view(np.uint64)
    # Until they choose, all but the most frequent words go by their endings.
    top = np.arange(min(FREQUENT, len(context)))
    units = Classes(context[:FREQUENT], top, FREQUENT + np.arange(ENDINGS))
    member = exchange(count_transitions(docs, units, FREQUENT + ENDINGS))
    own = member[FREQUENT + frequent.column("ending").to_numpy()]
    own[top] = member[top]
    classes = Classes(context, own, member[FREQUENT:])

    def context_of(words: DataFrame, endings: np.ndarray) -> Classes:
        sent = words.where("class is not null").where(
            (F.col("size") >= lowest) | (F.col("word") == int(END_WORD))).select(
            "word", "class").toArrow()
        return Classes(sent.column("word").to_numpy().view(np.uint64),
                       sent.column("class").to_numpy(), endings)

    for _ in range(CONTEXT_ROUNDS):
        classes = context_of(*choose_classes(count_neighbours(docs, classes, frequent_only=True)))
    words, endings = choose_classes(count_neighbours(docs, classes, frequent_only=False))
    return words, endings, count_transitions(docs, context_of(words, endings), CLASSES)


@dataclass
class ClassModel:
    """What tasks need to score texts."""

    words: np.ndarray  # the most frequent ones
    counts: np.ndarray
    classes: np.ndarray  # of these words, or -1 where the ending decides
    ending_classes: np.ndarray
    total: int
    distinct: int
    step: np.ndarray  # logarithm of each class transition over the size of the class

    def find(self, words: np.ndarray) -> np.ndarray:
        """Each word's place among the frequent ones or -1."""
        if not hasattr(self, "index"):
            self.index = segments.HashIndex(self.words)
        return self.index.find(words)


def learn(docs: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Model, and ``word, n, class`` of all words of ``docs``; a null text reads as empty.

    The class is null for words that take the one of their ending.
    """
    tasks.ship_package(docs.sparkSession)
    counts = count_words(docs)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words, endings, table = cluster(docs, counts)

    sizes = np.zeros(CLASSES)
    for group, size in words.where("class is not null").groupBy("class").agg(
            F.sum(F.col("size") + DISCOUNT)).collect():
        sizes[group] += size
    for ending, size in words.where("class is null").groupBy("ending").agg(F.sum("size")).collect():
        sizes[endings[ending]] += size
    sizes += DISCOUNT * np.bincount(endings, minlength=CLASSES)  # for unseen words
    plain = (table.sum(axis=0) + 1) / (table.sum() + CLASSES)
    follow = (table + SMOOTHING * plain) / (table.sum(axis=1, keepdims=True) + SMOOTHING)
    step = np.log10(follow) - np.log10(np.maximum(sizes, DISCOUNT))
    known = words.select("word", F.col("size").alias("n"), "class")
    sent = known.where((F.col("n") >= _at_least(counts, SENT_WORDS))
                       | (F.col("word") == int(END_WORD))).select(
        "word", "n", F.coalesce("class", F.lit(-1)).alias("class")).toArrow()
    found, n, classes = (sent.column(name).to_numpy() for name in ("word", "n", "class"))
    return ClassModel(found.view(np.uint64), n, classes, endings, total, distinct, step), known


def score_texts(docs: DataFrame, model: ClassModel, known: DataFrame) -> DataFrame:
    """Scores of each row of ``docs``, which keeps its ``doc_id``.

    ``n_tokens`` and ``n_known`` (seen in training), ``base_score`` of single words
    with one added to each count, ``score`` of the class model, both as base-10
    logarithms, and ``perplexity`` by token. A null or empty text is just its end.
    """
    step = model.step

    def kernel(texts: list[str | None]) -> pa.Array:
        words, endings, bounds = tokens([text or "" for text in texts])
        at = model.find(words)
        found = at >= 0
        seen, kind = np.zeros(len(words)), np.full(len(words), -1)
        seen[found], kind[found] = model.counts[at[found]], model.classes[at[found]]
        room = np.log10(np.where(kind >= 0, seen + DISCOUNT, np.maximum(seen - DISCOUNT, DISCOUNT)))
        kind = np.where(kind >= 0, kind, model.ending_classes[endings])
        # Words that were not sent are looked up later, with the steps to and from them.
        later = ~found & (words != END_WORD)
        before, after_later = np.roll(kind, 1), np.roll(later, 1)
        score = np.where(later, 0, room) + np.where(later | after_later, 0, step[before, kind])
        rare = np.flatnonzero(later)
        rest = tasks.fields(
            place=pa.array(rare), word=pa.array(words[rare].view(np.int64)),
            by_ending=pa.array(kind[rare], pa.int32()),
            before=pa.array(before[rare], pa.int32(), mask=after_later[rare]),
            after=pa.array(np.roll(kind, -1)[rare], pa.int32(), mask=np.roll(later, -1)[rare]))
        return tasks.fields(
            n_tokens=pa.array(np.diff(bounds)), known=pa.array(segments.sums_of(found, bounds)),
            base=pa.array(segments.sums_of(np.log10(seen + 1), bounds).astype(float)),
            score=pa.array(segments.sums_of(score, bounds).astype(float)),
            rare=pa.ListArray.from_arrays(
                pa.array(np.searchsorted(rare, bounds), pa.int32()), rest))

    @F.arrow_udf("double")
    def steps(before: pa.Array, kind: pa.Array, after: pa.Array) -> pa.Array:
        first, own, last = (x.fill_null(-1).to_numpy(zero_copy_only=False)
                            for x in (before, kind, after))
        return pa.array(step[first, own] + np.where(last >= 0, step[own, last], 0))

    score = tasks.text_function(
        "n_tokens long, known long, base double, score double, rare array<struct<place: long, "
        "word: long, by_ending: int, before: int, after: int>>", kernel)
    part = durable_checkpoint(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                    score(F.col("text").cast("string")).alias("s")).select("row", "doc_id", "s.*"),
        "text-scores")
    n = F.coalesce("n", F.lit(0))
    kind = F.coalesce("class", "by_ending")
    room = F.log10(F.when(F.col("class").isNotNull(), n + DISCOUNT).otherwise(
        F.greatest(n - DISCOUNT, F.lit(DISCOUNT))))
    previous = F.lag("kind").over(Window.partitionBy("row").orderBy("place"))
    rare = (part.select("row", F.explode("rare").alias("r")).select("row", "r.*")
            .join(known, "word", "left").withColumn("kind", kind)
            .withColumn("before", F.coalesce("before", previous))
            .withColumn("steps", steps("before", "kind", "after")).groupBy("row").agg(
                F.count("n").alias("more_known"), F.sum(F.log10(n + 1)).alias("more_base"),
                F.sum(room + F.col("steps")).alias("more_score")))
    zero = F.lit(0)
    return part.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero) - F.col("n_tokens")
         * float(np.log10(model.total + model.distinct + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", zero)).alias("score")).withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every stored document by a model of all folds but the held-out one."""
    docs = tasks.read_documents(spark, tables_dir).select("doc_id", "text")
    held_out = tasks.fold_bucket("doc_id", FOLDS) == HELD_OUT
    scores = score_texts(docs, *learn(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "perplexity")
