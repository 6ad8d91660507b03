"""The corpus pipeline from documents to sequences."""

import os

import corpus_pipeline


def test_documents_without_labels_stay(spark):
    rows = [(1, "the first document", None), (2, "漢字", None), (3, "12 + 3", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.in_a_known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [1, 2]


def test_documents_without_a_label_get_the_predicted_one(spark):
    rows = [(1, "the bikes are at the station near the river", "en"), (2, "les gares du quartier sont pleines le soir", "fr"),
            (3, "the station near the river", None), (4, "les gares sont pleines", None)]
    kept = corpus_pipeline.in_a_known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {row["doc_id"]: row["lang"] for row in kept.collect()} == {1: "en", 2: "fr", 3: "en", 4: "fr"}


def test_each_stage_removes_what_it_names(spark, tmp_path):
    benchmark = "which river flows past the old harbour and then turns north again"
    clean = ["the first document speaks about bikes and docks in the morning",
             "another text that tells how stations fill up near the river"]
    near = " ".join(f"step{n}" for n in range(60))
    rows = [(1, clean[0], "en"), (2, clean[1], "en"), (3, clean[0].replace(" ", "  "), "en"), (4, None, None), (5, "123", None),
            (6, near, "en"), (7, near + " more", "en"), (8, f"so {benchmark}?", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    docs, left = corpus_pipeline.documents(spark, str(tmp_path)), []
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang"]
        left.append(sorted(row["doc_id"] for row in docs.collect()))
    assert left == [[1, 2, 3, 6, 7, 8], [1, 2, 6, 7, 8], [1, 2, 6, 8], [1, 2, 6]]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row["doc_id"] for row in packed.collect()} == {1, 2, 6}
