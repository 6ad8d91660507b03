"""Source mixing against water-filling in plain Python."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stationlake.llm.source_mix import cyclic_weights, mix_sources, mixed_texts

SCHEMA = "doc_id long, source string, text string, size string, draw int"


def filled(sizes, weights, epochs=3):
    """Targets by clamping one source after another."""
    targets, total = {}, sum(sizes.values())
    while left := {source for source in sizes if source not in targets}:
        level = (total - sum(targets.values())) / sum(weights[source] for source in left)
        over = {source for source in left if weights[source] * level > epochs * sizes[source]}
        targets |= {source: epochs * sizes[source] if over else weights[source] * level for source in over or left}
    return targets


@pytest.fixture(scope="module")
def rows():
    # One source holds most words, one nothing but blanks; repeated ids, a null id, null and long texts.
    made_up = [(place, "big", "word " * (place % 40), "s", 1) for place in range(400)]
    made_up += [(1000 + place, name, "a b\tc", "s", 1) for place, name in enumerate(["small", None, "é", "z"] * 5)]
    return made_up + [(7, "small", "same id", None, None), (7, "small", "same id", None, None), (None, "z", "no id", None, None),
                      (2000, "blank", " ", None, None), (2001, "blank", None, None, None), (2002, "é", "long " * 30_000, None, None)]


def test_mix_meets_the_targets(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    sizes, names = defaultdict(int), {}
    for doc_id, source, text, *_ in rows:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda source: (source is None, (source or "").encode()))
    weights = {source: place % 3 + 1 for place, source in enumerate(order)}
    assert {row.source: row.weight for row in cyclic_weights(docs, [1, 2, 3]).collect()} == weights
    want, taken = filled(sizes, weights), defaultdict(int)
    mixed = mix_sources(docs, cyclic_weights(docs, [1, 2, 3])).collect()
    assert len(mixed) == len(rows)
    by_size = {(sizes[source], round(want[source], 6)) for source in sizes}
    assert {(row.source_size, round(row.target, 6)) for row in mixed} == by_size
    for row in mixed:
        assert row["size"] * row.repeats + row.extra == row.taken <= 3 * row["size"]
        taken[row.source_size, round(row.target, 6)] += row.taken
    # A repeated row at the end of the sample may be off by a word.
    groups = defaultdict(int)
    for source in sizes:
        groups[sizes[source], round(want[source], 6)] += want[source]
    assert all(abs(taken[key] - target) <= 2 for key, target in groups.items())
    again = mix_sources(docs.repartition(2), cyclic_weights(docs, [1, 2, 3])).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def test_texts_hold_the_words_taken(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).where("source <> 'é' AND doc_id <> 7")
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), ("z", 0.5)], "source string, weight double")
    texts = mixed_texts(docs, weights, seed=4)
    assert texts.columns == docs.columns
    found = {row.doc_id: row.words for row in texts.groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("words")).collect()}
    taken = {row.doc_id: row.taken for row in mix_sources(docs, weights, seed=4).collect() if row.taken}
    assert {doc_id: words for doc_id, words in found.items() if words} == taken


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert mix_sources(nothing, cyclic_weights(nothing, [1, 2])).collect() == []
