"""Exact and near duplicates against brute force."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from stationlake.llm import content_sort
from stationlake.llm.components import connected_components
from stationlake.llm.minhash import in_blocks, near_duplicates, spanning_links


def rows_of(df):
    return {row["doc_id"]: row["text"] for row in df.collect()}


def test_equal_texts_match_a_dictionary_of_texts(made_up):
    texts = rows_of(made_up)
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = {doc_id: (min(ids), len(ids), doc_id == min(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for doc_id in ids}
    found = {row[0]: tuple(row)[1:] for row in content_sort.equal_texts(made_up).collect()}
    assert found == expected


def test_texts_held_by_many_rows_are_split_and_joined_again(spark, monkeypatch):
    monkeypatch.setattr(content_sort, "HOT_SHARE", 20)
    docs = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 3 = 1, 'same  text', concat('text ', id)) AS text")
    found = content_sort.equal_texts(docs).where("group_size > 1").collect()
    assert len(found) == 1000
    assert {(row["keep_id"], row["group_size"]) for row in found} == {(1, 1000)}
    assert [row["doc_id"] for row in found if row["kept"]] == [1]


def test_one_row_stays_when_rows_repeat(spark, made_up):
    twice = made_up.union(made_up)
    kept = content_sort.without_repeats(twice)
    assert kept.columns == made_up.columns
    assert kept.count() == content_sort.equal_texts(made_up).where("kept").count()
    unnamed = spark.createDataFrame([(None, "a"), (None, "a"), (4, "b"), (None, "b")], "doc_id long, text string")
    assert sorted((row[0] or 0, row[1]) for row in content_sort.without_repeats(unnamed).collect()) == [(0, "a"), (4, "b")]


def brute_components(texts, length, percent):
    sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        size = min(length, len(words))
        sets[doc_id] = {tuple(words[at:at + size]) for at in range(len(words) - size + 1)} if words else set()
    label = {doc_id: doc_id for doc_id in texts}
    for one in sorted(sets):
        for other in sorted(sets):
            if one < other and sets[one] and 100 * len(sets[one] & sets[other]) >= percent * len(sets[one] | sets[other]):
                low, high = sorted((label[one], label[other]))
                label = {doc_id: low if at == high else at for doc_id, at in label.items()}
    return {doc_id: (len(sets[doc_id]), label[doc_id], label[doc_id] == doc_id) for doc_id in texts}


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_match_all_pairs(made_up, length):
    found = {row[0]: tuple(row)[1:] for row in near_duplicates(made_up, shingle_words=length).collect()}
    assert found == brute_components(rows_of(made_up), length, 80)


def test_blocks_let_every_pair_of_a_large_group_meet(spark):
    rows = spark.range(50).selectExpr("IF(id < 40, 1, id) AS key", "id AS item")
    parts = defaultdict(set)
    for row in in_blocks(rows, "key", "item", block=10).collect():
        parts[row["key"], row["part"]].add(row["item"])
    met = {(one, other) for items in parts.values() for one in items for other in items}
    assert all((one, other) in met for one in range(40) for other in range(40))
    assert max(map(len, parts.values())) < 40


def test_components_of_chains_and_stars(spark):
    edges = [(n, n + 1) for n in range(100, 140)] + [(7, n) for n in range(8, 30)] + [(50, 50), (61, 60), (60, 61)]
    found = {row["node"]: row["component"] for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: 100 for n in range(100, 141)} | {n: 7 for n in range(7, 30)} | {60: 60, 61: 60}


def test_spanning_links_reach_what_is_linked():
    near = lambda item, rest: np.abs(rest - item) == 2
    assert len(spanning_links(10, near)) == 8


def test_empty_tables(nothing):
    assert content_sort.equal_texts(nothing).count() == 0
    assert near_duplicates(nothing).count() == 0
