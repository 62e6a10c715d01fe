"""Near-duplicates, benchmark passages, personal data, languages, toxicity and scores on small rows.

All texts are made up for the tests, personal data and insults included.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from rebatekit.llm import (class_language_model, decontamination, language_profiles,
                           near_duplicates, personal_data, toxicity)

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst"]


def prose(rng: random.Random, words: int) -> list[str]:
    return rng.choices(WORDS, k=words)


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = rng.choices(WORDS, k=rng.randint(0, 1))
    return words


def bag_similarity(a: str, b: str) -> float:
    def bag(text):
        words = re.findall(r"\w+", text.lower())
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))

    x, y = bag(a), bag(b)
    return sum((x & y).values()) / sum((x | y).values())


def test_near_duplicate_groups_equal_brute_force(documents):
    rng = random.Random(5)
    texts = [None, "", "", "!!", "two words", "Two, words!"]
    for _ in range(12):
        base = prose(rng, rng.choice((6, 60, 300)))
        texts += [" ".join(edited(rng, base, n)) for n in (0, 0, 1, 2, 4, 8, 16)]
    docs = documents(texts, group=[str(i) for i in range(len(texts))])
    groups: dict[int, set[int]] = {}
    for row in near_duplicates.group_documents(docs).select("doc.doc_id", "group").collect():
        groups.setdefault(("null", row.doc_id) if row.group is None else row.group, set()).add(row.doc_id)
    wanted = {i: {i} for i in range(len(texts))}
    for a in range(4, len(texts)):
        for b in range(a):
            if b >= 4 and bag_similarity(texts[a], texts[b]) >= 0.8 and wanted[a] is not wanted[b]:
                wanted[a] |= wanted[b]
                for i in wanted[a]:
                    wanted[i] = wanted[a]
    wanted[1] = wanted[2] = {1, 2}
    assert {frozenset(g) for g in groups.values()} == {frozenset(g) for g in wanted.values()}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {min(g) for g in wanted.values()}


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(2)
    base = prose(rng, 40) * 5 + prose(rng, 200)
    texts = [" ".join(base), " ".join(edited(rng, base, 12)), " ".join(base[:240])]
    shingles, counts, bounds, _ = near_duplicates.bags(texts)
    signed = near_duplicates.signatures(shingles, counts, bounds)
    for a, b in ((0, 1), (0, 2), (1, 2)):
        assert abs((signed[a] == signed[b]).mean() - bag_similarity(texts[a], texts[b])) < 0.08


def test_benchmark_passages_with_edits(documents, spark):
    rng = random.Random(1)
    items = [prose(rng, n) for n in (8, 15, 40, 65)]
    texts, planted = [None, "", " ".join(prose(rng, 500))], []
    for item, words in enumerate(items):
        for edits in {0, int(decontamination.allowed_edits(np.array([len(words)]))[0])}:
            planted.append((len(texts), item))
            texts.append(" ".join(prose(rng, 50) + edited(rng, words, edits) + prose(rng, 50)))
    benchmark = spark.createDataFrame(
        [*((i, " ".join(words)) for i, words in enumerate(items)), (9, None), (10, "too short")],
        "item_id long, text string")
    docs = documents(texts)
    found = decontamination.find_benchmark_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == planted
    for row in found:
        inside = texts[row.doc_id][row.start:row.stop].split()
        assert abs(len(inside) - len(items[row.item_id])) <= row.edits
    clean = decontamination.drop_contaminated(docs, benchmark).collect()
    assert [r.doc_id for r in clean] == [0, 1, 2]
    assert decontamination.find_benchmark_passages(docs, benchmark.limit(0)).collect() == []


def nearest_stretch(item: list[str], text: list[str]) -> int:
    """The fewest word edits that turn the item into some stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        before, row[0] = row[0], i
        for j, other in enumerate(text, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (word != other))
    return min(row)


def test_passages_of_any_length_equal_an_exhaustive_search(documents, spark):
    rng = random.Random(12)
    sizes = [*range(1, 12), 48, 49, 97, 150, 300, 600] * 2
    chinese = [chr(0x4E00 + i) for i in range(900)]
    items = [rng.choices(chinese, k=n) if i % 3 == 2 else prose(rng, n) for i, n in enumerate(sizes)]
    glue = ["" if i % 3 == 2 else " " for i in range(len(sizes))]
    texts = []
    for item, words in enumerate(items):
        allowed = int(decontamination.allowed_edits(np.array([len(words)]))[0])
        for edits in (allowed, allowed, allowed + 2):
            other = rng.choices(chinese, k=30) if item % 3 == 2 else prose(rng, 30)
            texts.append((item, other + edited(rng, words, edits) + other))
    docs = documents([glue[item].join(words) for item, words in texts])
    benchmark = spark.createDataFrame([(i, glue[i].join(words)) for i, words in enumerate(items)],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in
             decontamination.find_benchmark_passages(docs, benchmark).collect()}
    for doc, (own, words) in enumerate(texts):
        for item in {own} | {i for i in range(len(items)) if len(items[i]) < 12}:
            allowed = int(decontamination.allowed_edits(np.array([len(items[item])]))[0])
            near = (glue[own] == glue[item]) and nearest_stretch(items[item], words) <= allowed
            assert ((doc, item) in found) == near, (doc, item, len(items[item]))


def plain_reference(text: str) -> list[tuple[str, int, int]]:
    found = [("email", *m.span()) for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        if all(int(x) <= 255 for x in m.group().split("."))]
    for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 13, 19),
                                       ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if least <= len(digits) <= most and (kind == "phone" or personal_data.luhn(digits)):
                found.append((kind, *m.span()))
    return found


def test_plain_spans_equal_patterns():
    rng = random.Random(4)
    for letters in ("a.@b-+ ", "01.25 ", "0123456789 -", "+12() .-9", "a@.1 +-(0"):
        for _ in range(1500):
            text = "".join(rng.choices(letters, k=rng.randint(0, 40)))
            assert personal_data.plain_spans(text) == plain_reference(text)


def test_disguised_data_maps_back_to_the_text(documents):
    texts = ["write to ann.lee at mail dot example dot com now", "ann [at] mail (dot) com", None,
             "four four nine eight nine five one three nine one four seven seven three three three",
             "look at me. the red dot is here", "ann@mail.com or 10.0.0.1"]
    rows = personal_data.redact(documents(texts, n_chars=["0"] * len(texts))).collect()
    assert [r.text for r in rows] == ["write to [EMAIL] now", "[EMAIL]", None, "[CARD]", texts[4],
                                      "[EMAIL] or [IP]"]
    spans = personal_data.find_personal_data(documents(texts)).collect()[0].spans
    assert spans == "email:9:44"


def test_languages_by_profile(documents):
    rng = random.Random(6)
    made = {"aa": "bcdea", "bb": "xyzuo"}
    texts, langs = [], []
    for i in range(60):
        lang = ("aa", "bb")[i % 2]
        texts.append(" ".join("".join(rng.choices(made[lang], k=5)) for _ in range(30)))
        langs.append(lang)
    docs = documents([*texts, None, "", "12 !"], lang=[*langs, "aa", None, None])
    profiles = language_profiles.learn_profiles(docs)
    rows = language_profiles.predict_language(docs, profiles).collect()
    assert [r.lang_pred for r in rows] == [*langs, "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in language_profiles.predict_language(docs, profiles.limit(0)).collect()
            } == {"und"}


def test_toxic_texts_are_told_apart_on_new_rows(documents, spark):
    rng = random.Random(8)
    bad = ["blorgh", "snarkle", "grimfut", "vexop"]
    texts, marks = [], []
    for i in range(900):
        words = prose(rng, 60)
        if i % 5 == 0:
            words[3], words[30] = rng.sample(bad, 2)
        texts.append(" ".join(words))
        marks.append(int(i % 5 == 0))
    labels = spark.createDataFrame([(i, m) for i, m in enumerate(marks[:600])] + [(None, 1)],
                                   "doc_id long, toxic int")
    docs = documents([*texts, None, ""])
    model = toxicity.learn(docs, labels)
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()}
    right = sum((i in kept) == (not marks[i]) for i in range(600, 900))
    assert right >= 295 and {900, 901} <= kept
    calm = toxicity.learn(docs, labels.where("toxic = 0"))
    assert toxicity.drop_toxic(docs, calm).count() == docs.count()


def test_labelled_texts_are_found_without_a_shuffle(documents, spark, monkeypatch):
    """Labels of large tables look too big to broadcast until they are sampled."""
    stored, store = [], toxicity.durable_checkpoint
    monkeypatch.setattr(toxicity, "durable_checkpoint",
                        lambda rows, name: stored.append(rows) or store(rows, name))
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, 0), (2, None), (3, 0), (None, 1), (9, 1)],
                                   "doc_id long, toxic int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        toxicity.learn(documents(["one", "two", "three", None, "five"]), labels)
        plan = stored[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert sorted(map(tuple, stored[0].collect())) == [(0, "one", 1), (1, "two", 0), (1, "two", 0)]


def test_shouting_is_the_share_of_capitals_in_the_whole_text():
    texts = ["Hello there", "hELLO THERE", "aaaaaaaAaaaaaaA", "aAAAAAAaAAAAAA", ""]
    assert toxicity.pattern_votes(texts)[:, 0].tolist() == [False, True, False, True, False]


def test_scores_of_single_words_and_the_class_model(documents):
    rng = random.Random(9)
    halves = WORDS[::2], WORDS[1::2]  # words of one kind follow each other
    texts = [" ".join(rng.choices(halves[i % 2], k=80)) for i in range(80)]
    docs = documents([*texts, None, "A b\tunseenword"])
    rows = class_language_model.score_texts(
        docs, *class_language_model.learn(documents(texts[:60]))).collect()
    counts = Counter(w for t in texts[:60] for w in [*t.split(), None])
    total, kinds = sum(counts.values()), len(counts)
    for row, text in zip(sorted(rows), [*texts, "", "a b unseenword"], strict=True):
        words = [*text.split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words)
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in counts for w in words))
        assert math.isclose(row.base_score, base, abs_tol=1e-6)
    held_out = sorted(rows)[60:80]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_every_repeated_word_is_clustered_by_its_neighbours(documents, monkeypatch):
    rng = random.Random(10)
    # Two kinds of words take turns; all 3,000 have the same ending.
    halves = [f"{i}ab" for i in range(0, 3000, 2)], [f"{i}ab" for i in range(1, 3000, 2)]
    texts = [" ".join(rng.choice(halves[i % 2]) for i in range(200)) for _ in range(300)]
    docs = documents([*texts, "1ab new 2ab newer newest 3ab", None])

    def scores():
        return sorted(class_language_model.score_texts(
            docs, *class_language_model.learn(documents(texts[:250]))).collect())

    rows = scores()
    gain = sum(r.score - r.base_score for r in rows[250:300]) / sum(r.n_tokens for r in rows[250:300])
    assert gain > 0.25  # knowing the kind of each word is worth log10(2) = 0.3
    # The result does not depend on how many words the tasks hold.
    monkeypatch.setattr(class_language_model, "SENT_WORDS", 700)
    for row, other in zip(rows, scores(), strict=True):
        assert row[:4] == other[:4]
        assert np.allclose(row[4:], other[4:], rtol=1e-6)


def test_scores_without_training_texts(documents):
    docs = documents(["a b", None])
    rows = class_language_model.score_texts(docs, *class_language_model.learn(docs.limit(0))).collect()
    assert [(r.n_known, r.score < 0) for r in rows] == [(0, True)] * 2


def test_a_huge_group_meets_only_the_texts_of_others(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL_TEXTS", 10)
    shared = spark.createDataFrame([(5, i) for i in range(2000)] + [(6, i) for i in range(50)],
                                   "key long, content long")
    groups = spark.createDataFrame([(i, 0) for i in range(1, 1997)], "content long, component long")
    codes = bytes(near_duplicates.SLOTS)
    signed = spark.createDataFrame([(i, [5] * near_duplicates.BANDS, codes) for i in range(2000)],
                                   "content long, bands array<long>, codes binary")
    pairs = near_duplicates._pairs_between_groups(shared, signed, groups).collect()
    # Three texts are alone; each pairs with all others, which are alike here.
    assert len(pairs) == len(set(pairs)) == 3 * 1997 + 3
