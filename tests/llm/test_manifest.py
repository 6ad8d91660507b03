"""Merkle manifests against a plain tree in Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from stationlake.llm import manifest

SCHEMA = "doc_id long, lang string, text string, root string, tree string, place long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[start:start + 8]) for start in range(0, len(nodes), 8)]
    return nodes[0]


def published(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return manifest.merkle_manifest(docs.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("text"))))


@pytest.fixture(scope="module")
def rows():
    # Groups of 70, 9, 8 and 1 rows; repeated rows, a null id, null and empty texts, one very long text.
    made_up = [(place, "en", f"text {place}", "x", None, 1) for place in range(67)]
    made_up += [(5, "en", "text 5", "x", None, 1), (5, "en", "other", "x", None, 1), (None, "en", None, "x", None, 1)]
    made_up += [(place, None, "", "y", "t", 2) for place in range(200, 209)]
    made_up += [(place, "é", "é" * 100_000, "y", "t", 2) for place in range(8)]
    return [*made_up, (1, "", "alone", None, None, None)]


def test_roots_match_a_plain_tree(spark, rows):
    leaf = lambda row: digest(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in (row[0], row[2])])
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0], leaf(row)))
    subroots = {lang: top([found[2] for found in sorted(group)]) for lang, group in groups.items()}
    root = top([subroots[lang] for lang in sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))])
    found = published(spark, rows).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((str(row[0]), leaf(row)) for row in rows) == sorted((str(row.doc_id), row.leaf) for row in found)
    assert all(row.subroot == subroots[row.lang] and row.root == row.folded == root for row in found)


def test_changed_rows_do_not_lead_to_the_root(spark, rows):
    proven = published(spark, rows).withColumn("changed", manifest.row_digest(F.col("doc_id"), F.concat("text", F.lit("!"))))
    assert proven.where(manifest.fold(F.col("changed"), F.col("proof")) == F.col("root")).where("text IS NOT NULL").count() == 0


def test_more_rows_than_one_task_takes(spark):
    docs = spark.range(manifest.RUN + 9).select(F.col("id").alias("doc_id"), F.lit("a").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    found = manifest.merkle_manifest(docs)
    want = top([digest(str(place)) for place in range(manifest.RUN + 9)])
    assert found.where((F.col("root") != want) | (manifest.fold(F.col("leaf"), F.col("proof")) != want)).count() == 0
    assert found.count() == manifest.RUN + 9


def test_empty_table(spark):
    assert published(spark, []).collect() == []
