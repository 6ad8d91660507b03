"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept and returns documents with
the same columns; the last one returns packed sequences.  ``run`` writes
every result as Parquet under the shared folder that the cluster names in
``spark.checkpoint.dir``, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import content_sort, language_id, minhash, packing, phrase_index
from stationlake.llm.queries import documents, tokenizer_file
from stationlake.llm.staging import narrow_join, stage
from stationlake.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ids aren't among the rejected ones."""
    return narrow_join(docs, stage(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti")


def in_a_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any text in a language, and label the others that lack a label by their predicted one.

    Those without are null texts and texts without a letter.  A text whose
    language can't be told, since no document has a label, stays.
    """
    found = language_id.identify_languages(docs, carry=True)
    has_letters = found["row.text"].rlike(r"\p{L}")
    kept = found.where((found["lang_pred"] != language_id.UNDETERMINED) | has_letters)
    predicted = F.nullif(F.col("lang_pred"), F.lit(language_id.UNDETERMINED))
    return kept.select("row.*", predicted.alias("_predicted")).withColumn("lang", F.coalesce("lang", "_predicted")).drop("_predicted")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return content_sort.without_repeats(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of documents that share 80 % of their two-word shingles."""
    return _without(docs, minhash.near_duplicates(docs, shingle_words=2).where("NOT kept"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter one."""
    return _without(docs, phrase_index.contamination(docs, read_table(spark, folder, "benchmark")).where("contaminated"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, cut and packed into sequences of 4,096."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("language", in_a_known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = documents(spark, folder)
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
