"""Exact deduplication by sorting the contents of documents.

Splitters sampled from the texts range-partition the rows, an external sort
puts equal texts next to each other, and neighbours are compared in full.
Built-in DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.staging import stage

# A text held by more than one row in this many is split over several tasks;
# there can't be more such texts than this.
HOT_SHARE = 1000


def normalised(text: str) -> F.Column:
    """The text with every run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                carry: bool = False) -> DataFrame:
    """Find the rows whose texts are equal after white space is normalised.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest id among
    the equal texts), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.  Exactly one row of a group is kept, also when ids
    repeat.  A null id sorts after all others.  With ``carry`` the whole
    input row comes along as the struct ``row``; otherwise no other column is
    read.

    Rows are dealt out by the opening characters of the text, then by a hash
    of all of it, so that a shared opening doesn't fill one range.  Texts
    held by a large share of all rows are counted beforehand, combined before
    the shuffle, and their rows are split over many ranges.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       *([F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")] if carry else []))
    keyed = rows.withColumn("digest", F.xxhash64(normalised("text")))

    total = docs.count()
    share = F.ceil(F.col("count") * HOT_SHARE / F.lit(max(total, 1))).cast("int")
    hot = stage(keyed.groupBy("digest").count().where(F.col("count") * HOT_SHARE > total).where("count > 1")
                .select("digest", share.alias("slices")), "hot-texts")
    hot_groups = stage(
        keyed.join(F.broadcast(hot), "digest", "left_semi").groupBy(normalised("text").alias("content"))
        .agg(F.min("doc_id").alias("hot_id"), F.count("*").alias("hot_size"))
        .select(F.sha2("content", 256).alias("text_sha256"), "hot_id", "hot_size"), "hot-groups")

    slice_no = F.pmod(F.xxhash64("doc_id"), F.coalesce("slices", F.lit(1)))
    ranged = (keyed.join(F.broadcast(hot), "digest", "left")
              .withColumn("opening", F.substring(normalised("text"), 1, 24)).withColumn("slice", slice_no)
              .drop("slices").repartitionByRange("opening", "digest", "slice"))
    equal = Window.partitionBy("opening", "digest", "slice", "content").orderBy(F.asc_nulls_last("doc_id"))
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    grouped = (ranged.withColumn("content", normalised("text"))
               .withColumns({"first_id": F.first("doc_id").over(whole), "size": F.count(F.lit(1)).over(whole),
                             "place": F.row_number().over(equal)})
               .withColumn("text_sha256", F.sha2("content", 256)))

    keep_id = F.when(F.col("hot_size").isNull(), F.col("first_id")).otherwise(F.col("hot_id"))
    return (grouped.join(F.broadcast(hot_groups), "text_sha256", "left").withColumn("keep_id", keep_id)
            .select("doc_id", "keep_id", F.coalesce("hot_size", "size").alias("group_size"),
                    ((F.col("place") == 1) & F.col("first_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    "text_sha256", *(["row"] if carry else [])))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows, with one row left of each group of equal texts."""
    return equal_texts(docs, id_col, text_col, carry=True).where("kept").select("row.*")
