"""Benchmark passages in training documents, found with a positional inverted index.

The index holds where each benchmark term stands in the training documents.
A window of benchmark words is looked up from its rarest term: the places of
that term name the possible starts of the window, and the lists of the other
terms, shifted by their offsets, are intersected with them.  Built-in
DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.staging import narrow_join, stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words are runs of ASCII letters, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))


def term(word: Column) -> Column:
    """A 64-bit number for a word in which only A-Z are lower-cased."""
    return F.xxhash64(F.when(F.lower(word) == word, word).otherwise(F.translate(word, UPPER, LOWER)))


def benchmark_windows(items: DataFrame, size: int) -> DataFrame:
    """Every term of every window: ``item_id, window_id, length, shift, term``; short items are one window."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), words_of("text").alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    windows = (words.where(F.size("words") > 0).withColumn("start", F.explode(starts))
               .select("item_id", F.slice("words", F.col("start") + 1, size).alias("words")).distinct())
    return windows.select("item_id", F.xxhash64("item_id", "words").alias("window_id"), F.size("words").alias("length"),
                          F.posexplode("words").alias("shift", "word")).select(
                              "item_id", "window_id", "length", "shift", term(F.col("word")).alias("term"))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the given terms stand: ``row_id, doc_id, place, term``.

    Each document also has the empty word after its last one, so that its
    number of words can be read from the index.
    """
    places = docs.select("row_id", "doc_id", F.posexplode(F.concat(words_of("text"), F.array(F.lit("")))).alias("place", "word"))
    wanted = stage(terms.select("term").union(terms.sparkSession.range(1).select(term(F.lit("")))).distinct(), "terms")
    return stage(narrow_join(places.select("row_id", "doc_id", "place", term(F.col("word")).alias("term")), wanted, "term"), "index")


def lookup_plans(index: DataFrame, windows: DataFrame) -> DataFrame:
    """The terms of each window that can occur, rarest first: ``item_id, window_id, length, terms``."""
    frequency = index.groupBy("term").agg(F.count("*").alias("frequency"))
    entry = F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "shift", "term")
    return (windows.join(frequency, "term", "left").groupBy("item_id", "window_id", "length")
            .agg(F.sort_array(F.collect_list(entry)).alias("terms")).where(F.col("terms")[0]["frequency"] > 0))


def phrase_matches(index: DataFrame, windows: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Exact matches ``row_id, start, length, item_id`` and proximity matches ``row_id, item_id``.

    An exact match has all terms of a window in order.  A proximity match has
    the two rarest terms of a window no farther apart than ``size`` words.
    """
    plans = stage(lookup_plans(index, windows), "lookup-plans")
    first = plans.select("item_id", "length", "terms", F.col("terms")[0]["term"].alias("term"))
    starts = (narrow_join(index, first, "term", max_rows=100_000)
              .select("row_id", "place", "item_id", "length", "terms",
                      (F.col("place") - F.col("terms")[0]["shift"]).alias("start")))
    alone = starts.where("length = 1").select("row_id", "start", "length", "item_id")

    # The second list is met in blocks of places, so that a term repeated all over a text stays cheap.
    seconds = stage(plans.where("length > 1").select(F.col("terms")[1]["term"].alias("term")).distinct(), "second-terms")
    other = narrow_join(index, seconds, "term").select(
        "row_id", "term", F.col("place").alias("other"), F.floor(F.col("place") / size).alias("block"))
    block = F.floor(F.col("place") / size)
    pairs = stage(starts.where("length > 1").withColumn("term", F.col("terms")[1]["term"])
                  .withColumn("block", F.explode(F.array(block - 1, block, block + 1)))
                  .join(other, ["row_id", "term", "block"]).where(F.abs(F.col("other") - F.col("place")) <= size)
                  .withColumn("aligned", F.col("other") == F.col("start") + F.col("terms")[1]["shift"])
                  .select("row_id", "start", "length", "item_id", "aligned",
                          F.when(F.col("aligned"), F.slice("terms", 3, size)).alias("rest")), "term-pairs")

    aligned = pairs.where("aligned")
    documents = stage(aligned.select("row_id").distinct(), "aligned-documents")
    expected = aligned.where("length > 2").withColumn("next", F.explode("rest")).select(
        "row_id", "start", "length", "item_id", F.col("next.term").alias("term"),
        (F.col("start") + F.col("next.shift")).alias("place"))
    whole = (expected.join(narrow_join(index, documents, "row_id", "left_semi"), ["row_id", "place", "term"])
             .groupBy("row_id", "start", "length", "item_id").agg(F.count_distinct("place").alias("met"))
             .where("met = length - 2").drop("met"))
    exact = alone.unionByName(aligned.where("length = 2").select(alone.columns)).unionByName(whole)
    return exact, pairs.select("row_id", "item_id")


def contamination(docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Measure how much of each document stands in the benchmark.

    Returns one row per document row: ``doc_id``, ``n_words``, ``n_hit``
    (words inside an occurrence of any run of ``size`` benchmark words; a
    shorter item is one run), ``n_items`` and ``items_sha256`` (the items
    with such runs: their number, and the checksum of their sorted ids,
    comma-joined), ``contaminated`` and ``n_near_items`` (items with at least
    a proximity match).  Null and empty texts have no words; null and empty
    items match nothing.  Rows without an id and rows that share one are
    documents of their own.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    benchmark = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    windows = stage(benchmark_windows(benchmark, size), "benchmark-windows")
    index = build_index(texts, windows)
    exact, near = phrase_matches(index, windows, size)
    exact = stage(exact, "matches")

    hits = (exact.select("row_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("place"))
            .distinct().groupBy("row_id").agg(F.count("*").alias("n_hit")))
    found = exact.groupBy("row_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    close = near.union(exact.select("row_id", "item_id")).distinct().groupBy("row_id").agg(F.count("*").alias("n_near_items"))
    counts = index.where(F.col("term") == term(F.lit(""))).select("row_id", "doc_id", F.col("place").cast("long").alias("n_words"))
    none = F.lit(0).cast("long")
    return (counts.join(hits, "row_id", "left").join(found, "row_id", "left").join(close, "row_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", none).alias("n_hit"),
                    F.coalesce(F.size("items").cast("long"), none).alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated"),
                    F.coalesce("n_near_items", none).alias("n_near_items")))
