"""Mixing the sources of a corpus to target weights.

Every source gets a share of the mix by its weight.  No source may be
repeated more often than a given number of epochs: where its share is
larger, it is clamped, and what is left over is dealt out anew by weight
until no share is too large.  Documents are then repeated whole as often as
that goes into the share, and the rest is a seeded sample of the source.
Built-in DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.ordering import group_key, running_sums
from stationlake.llm.staging import narrow_join, stage

EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"
# Between white space and the word after it.
_NEXT_WORD = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sized(docs: DataFrame, seed: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Number of words, source and random place of every document, beside its ``row``."""
    column = lambda name: F.col(f"`{name}`")
    return docs.select(column(id_col).alias("doc_id"), count_words(column(text_col)).alias("size"),
                       group_key(column(source_col)).alias("source"),
                       F.xxhash64(F.lit(seed), column(id_col)).alias("draw"))


def cyclic_weights(docs: DataFrame, weights: list[float], source_col: str = "source") -> DataFrame:
    """``source, weight``: the sources in order of their names, null last, take the weights in turn."""
    source = F.col(f"`{source_col}`")
    sources = docs.select(source.alias("source")).distinct().select(
        "source", F.lit("").alias("all"), F.coalesce(source.isNull(), F.lit(True)).alias("unnamed"))
    numbered = running_sums(sources, "all", ["unnamed", "source"], place=F.lit(1))
    return numbered.select("source", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("place") - 1, F.lit(len(weights)))
                                                  .cast("int") + 1).cast("double").alias("weight"))


def fill(sources: DataFrame, epochs: float = EPOCHS) -> DataFrame:
    """Add the ``target`` of each source: its share of all words by weight, at most ``epochs`` times its size.

    Each pass clamps the sources whose share is too large and raises the
    level of the others; only three sums reach the driver.
    """
    cap, weight = F.col("source_size") * F.lit(float(epochs)), F.col("weight")
    level = 0.0
    while True:
        clamped = cap <= weight * level
        total, taken, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(clamped, cap).otherwise(0.0)), F.sum(F.when(clamped, 0.0).otherwise(weight))).first()
        if not open_weight or level >= (total - taken) / open_weight:
            return sources.withColumn("target", F.least(cap, weight * level) if open_weight else cap)
        level = (total - taken) / open_weight


def plan_mix(docs: DataFrame, weights: DataFrame, epochs: float = EPOCHS, seed: int = 1, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes, and for each source what to take of it.

    A source's documents are taken ``repeats`` times as a whole, then once
    more in random order until its target is met: those before the document
    ``last_draw``, and a ``last_share`` of that one.
    """
    sizes = stage(sized(docs, seed, id_col, text_col, source_col), "document-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = totals.join(weights.select(group_key(F.col("source")).alias("source"), "weight"), "source", "left")
    targets = stage(fill(stage(weighted.fillna(0.0, "weight"), "source-weights"), epochs), "source-targets")
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    quotas = targets.withColumn("repeats", repeats).withColumn(
        "quota", F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("long"))

    # Rows that share an id share their place too, so they count as one here.
    places = sizes.where("size > 0").groupBy("source", "draw").agg(F.sum("size").alias("size"))
    ordered = running_sums(places, "source", ["draw"], so_far=F.col("size"))
    last = narrow_join(ordered, stage(quotas.select("source", "quota"), "quotas"), "source").where(
        "so_far >= quota AND so_far - size < quota").select(
            "source", F.col("draw").alias("last_draw"), ((F.col("quota") - F.col("so_far") + F.col("size")) / F.col("size"))
            .alias("last_share"))
    return sizes, stage(quotas.join(last, "source", "left"), "source-plan")


def _taken_once_more() -> Column:
    """Words of a document that the last, partial repetition of its source takes."""
    return (F.when(F.col("draw") < F.col("last_draw"), F.col("size"))
            .when(F.col("draw") == F.col("last_draw"), F.round(F.col("size") * F.col("last_share")).cast("long")).otherwise(0))


def mix_sources(docs: DataFrame, weights: DataFrame, epochs: float = EPOCHS, seed: int = 1, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How much of each document a mix of the sources takes.

    ``weights`` has a ``source`` and a ``weight``; a source without one gets
    nothing.  The mix has as many words as the corpus, less only if every
    source is clamped.  Returns one row per input row: ``doc_id``, ``size``
    in words, ``source_size``, ``target`` (words wanted of its source),
    ``repeats`` (whole repetitions), ``extra`` (words of one more, partial
    repetition) and ``taken`` (all words, repeats counted).  Null and empty
    texts have no words.  The same input and seed give the same mix.
    """
    sizes, plan = plan_mix(docs, weights, epochs, seed, id_col, text_col, source_col)
    mixed = narrow_join(sizes, plan, "source").withColumn("extra", _taken_once_more())
    return mixed.select("doc_id", "size", "source_size", "target", F.col("repeats").cast("long").alias("repeats"),
                        F.col("extra").cast("long").alias("extra"),
                        (F.col("repeats") * F.col("size") + F.col("extra")).cast("long").alias("taken"))


def mixed_texts(docs: DataFrame, weights: DataFrame, epochs: float = EPOCHS, seed: int = 1, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: the input rows, each as often as the mix takes it.

    A row's last copy is cut after the words that the mix takes of it.  All
    columns come along.
    """
    _, plan = plan_mix(docs, weights, epochs, seed, id_col, text_col, source_col)
    columns = [F.col(f"`{name}`") for name in docs.columns]
    text = F.col(f"row.`{text_col}`")
    rows = docs.select(F.struct(*columns).alias("row"), F.xxhash64(F.lit(seed), F.col(f"`{id_col}`")).alias("draw"),
                       count_words(F.col(f"`{text_col}`")).alias("size"), group_key(F.col(f"`{source_col}`")).alias("source"))
    planned = narrow_join(rows, plan, "source").withColumn("extra", _taken_once_more())
    copies = (F.col("repeats") + F.when(F.col("extra") > 0, 1).otherwise(0)).cast("int")
    numbered = planned.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    blank_start = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    opening = F.array_join(F.slice(F.split(text, _NEXT_WORD), F.lit(1), (F.col("extra") + blank_start).cast("int")), "")
    cut = F.when((F.col("copy") > F.col("repeats")) & (F.col("extra") < F.col("size")), opening).otherwise(text)
    return numbered.select(*[cut.alias(name) if name == text_col else F.col(f"row.`{name}`") for name in docs.columns])
