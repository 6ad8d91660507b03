"""Language identification and text scoring, judged on texts they didn't learn from."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlake.llm import word_contexts
from stationlake.llm.language_id import count_phrases, identify_languages, parsing_table, suffix_automaton
from stationlake.llm.pitman_yor import Restaurants, score_texts
from stationlake.llm.word_contexts import Followers, Pairs, first_menu, seat


@pytest.fixture(scope="module")
def tongues(spark):
    """Two invented languages with their own syllables; every fourth text is for judging."""
    draw = random.Random(2)
    parts = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ei", "ung", "ver", "ach"]}
    word = lambda lang: "".join(draw.choice(parts[lang]) for _ in range(min(int(draw.expovariate(0.7)) + 1, 5)))
    rows = [(n, " ".join(word(lang) for _ in range(draw.randint(3, 80))), lang) for n, lang in enumerate(["aa", "bb"] * 100)]
    rows += [(900, None, "aa"), (901, "", None), (902, "12 + 3 = 15", "bb"), (903, "漢字", None), (904, "kalo " * 20000, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)


def test_languages_of_held_out_texts(tongues):
    found = {row["doc_id"]: row for row in identify_languages(tongues, learn=F.col("doc_id") % 8 > 1).collect()}
    assert all(found[n]["lang_pred"] == ["aa", "bb"][n % 2] for n in range(200))
    assert [found[n]["lang_pred"] for n in (900, 901, 902, 904)] == ["und", "und", "und", "aa"]
    assert found[903]["lang_pred"] in ("aa", "bb")
    assert all(0 <= row["score"] <= 1 for row in found.values())


def test_languages_without_labels(tongues, nothing):
    assert identify_languages(nothing).count() == 0
    kept = identify_languages(tongues, learn=F.lit(False), carry=True)
    assert {row["lang_pred"] for row in kept.collect()} == {"und"}
    assert kept.select("row.*").columns == tongues.columns


def test_phrases_are_the_longest_matches():
    sample, text = [1, 2, 3, 1, 2, 2], [1, 2, 2, 3, 1, 3, 4, 1, 2]
    known = {tuple(sample[a:b]) for a in range(6) for b in range(a + 1, 7)}
    expected, at = 0, 0
    while at < len(text):
        size = max((n for n in range(1, len(text) - at + 1) if tuple(text[at:at + n]) in known), default=1)
        expected, at = expected + 1, at + size
    table = parsing_table(suffix_automaton(sample), 5)
    assert count_phrases(table, np.array(text)[:, None])[0] == expected


def test_baseline_is_exact_and_the_model_beats_it(tongues):
    learn = F.col("doc_id") % 5 > 0
    rows = {row["doc_id"]: row for row in score_texts(tongues, learn).collect()}
    texts = {row["doc_id"]: (row["text"] or "").lower().split() + ["\n"] for row in tongues.collect()}
    counts = Counter(word for doc_id, text in texts.items() if doc_id % 5 for word in text)
    total = sum(counts.values())
    for doc_id, text in texts.items():
        row = rows[doc_id]
        base = sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in text)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(text), sum(word in counts for word in text), total)
        assert row["base_score"] == pytest.approx(base)
    judged = [rows[doc_id] for doc_id in range(0, 200, 5)]
    assert sum(row["score"] for row in judged) > sum(row["base_score"] for row in judged)


def test_scores_without_training_texts(tongues, nothing):
    assert score_texts(nothing, F.lit(True)).count() == 0
    assert {row["n_known"] for row in score_texts(tongues, F.lit(False)).collect()} == {0}


def test_seating_opens_as_many_tables_as_the_process_expects():
    draw = np.random.default_rng(1)
    tables = seat(np.full(4000, 50), np.full(4000, 1.0), 0.0, draw)
    assert tables.mean() == pytest.approx(sum(1 / (1 + n) for n in range(50)), rel=0.15)


def test_predictions_of_a_context_add_up_to_one():
    context = np.repeat([0x20, 0x6120, 0x6220], 3)
    restaurants = Restaurants(context, np.tile([97, 98, 32], 3), np.arange(1, 10) * 10)
    restaurants.sweep(np.random.default_rng(1))
    chance, fresh = restaurants.predict()
    root = restaurants.length == 0
    missing = 256 - root.sum()
    assert chance[root].sum() + missing * fresh[0] / 256 == pytest.approx(1)


def test_word_order_changes_the_score(spark):
    draw = random.Random(6)
    orders = [["the", "old", "cat", "sat", "on", "a", "mat"], ["we", "ride", "home", "by", "bike", "at", "dawn"]]
    texts = [" ".join(word for _ in range(12) for word in draw.choice(orders)) for _ in range(60)]
    jumbled = [" ".join(draw.sample(text.split(), len(text.split()))) for text in texts[:10]]
    docs = spark.createDataFrame([*enumerate(texts), *enumerate(jumbled, 100), (None, "the cat"), (7, texts[7])], "doc_id long, text string")
    rows = score_texts(docs.repartition(3), (F.col("doc_id") > 9) & (F.col("doc_id") < 100)).collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(rows) == 72
    for number in range(10):
        assert found[number]["base_score"] == pytest.approx(found[100 + number]["base_score"])
        assert found[number]["score"] > found[100 + number]["score"] + 20


def test_followers_of_a_word_have_probabilities_that_add_up_to_one():
    draw = np.random.default_rng(8)
    left, right = draw.integers(1, 9, (2, 4000))
    menu = first_menu(np.arange(101, 109), np.bincount(left)[1:], 4000, 8)
    followers = Followers([Pairs(left, right, menu.keys[left], menu.keys[right], left * 0, draw.random(4000) < 0.9)], menu)
    assert followers.counts.sum() < 4000
    for own, fresh in followers.samples(1):
        assert np.bincount(followers.place, own) + fresh == pytest.approx(np.ones(8))


def test_frequent_words_spread_over_parts_score_alike(spark, monkeypatch):
    draw = random.Random(8)
    words = [f"w{number}" for number in range(30)]
    rows = [(n, " ".join(draw.choices(words, range(1, 31), k=80))) for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = []
    for tokens in (2_000_000, 1500):
        monkeypatch.setattr(word_contexts, "PART_TOKENS", tokens)
        scores.append({row["doc_id"]: row["score"] for row in score_texts(docs, F.col("doc_id") % 7 > 0).collect()})
    assert scores[1] == pytest.approx(scores[0], rel=0.02)
