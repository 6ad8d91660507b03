"""Jobs over the text tables of one folder: ``documents``, ``pages``, ``benchmark`` and ``conversations``.

Each function takes ``(spark, folder)`` and returns a DataFrame over the
whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import (content_sort, conversations, language_id, main_text, minhash, packing, phrase_index,
                             pitman_yor, source_mix, suffixes)
from stationlake.session import apply_defaults
from stationlake.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(apply_defaults(spark), folder, "documents")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(folds: int) -> Column:
    """Documents that a model doesn't learn from: one fold of ``folds``, by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = documents(spark, folder)
    found = language_id.identify_languages(docs.select("doc_id", "text", "lang"), learn=~held_out(4))
    return found.select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")


def text_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a model of six sevenths of them, beside a unigram baseline."""
    scored = pitman_yor.score_texts(documents(spark, folder), learn=~held_out(7))
    return scored.select("doc_id", held_out(7).alias("held_out"), *scored.columns[1:])


def conversation_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Chat logs as training text, without snapshots of conversations that went on."""
    return conversations.format_conversations(read_table(apply_defaults(spark), folder, "conversations"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts."""
    return content_sort.equal_texts(documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(apply_defaults(spark), folder, "pages").select("page_id", "url", "html")
    found = main_text.extract_main_text(pages)
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return minhash.near_duplicates(documents(spark, folder), shingle_words=2, percent=80)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 4,096 tokens, with a checksum of their ids."""
    pieces = packing.pack(documents(spark, folder), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, by windows of ten words."""
    return phrase_index.contamination(documents(spark, folder), read_table(spark, folder, "benchmark"), size=10)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages of every document that stand in an earlier one."""
    return suffixes.repeated_passages(documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document goes into a mix in which the sources weigh 1, 2, 3 in turn."""
    docs = documents(spark, folder)
    mixed = source_mix.mix_sources(docs, source_mix.cyclic_weights(docs, [1, 2, 3]))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
