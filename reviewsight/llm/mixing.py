"""Mixing document sources to target weights by weighted sampling without replacement.

A source whose target exceeds its size is taken whole as often as it fits;
what is left of the target is filled by documents in the order of
exponential keys divided by their quality weight, until the running sum of
their sizes reaches it.  The keys come from a hash of the document id, so
reruns choose the same documents.

The running sums never need all documents of a source in one task.  Sizes are
summed in bins of the key, and the bin in which the target is reached is cut
into bins again until it holds few documents; only these are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewsight.llm.storage import stored
from reviewsight.llm.texts import letter_count

#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (3, 1, 2)
#: The mix has this many times the words of its input.
MIX_SHARE = 1.5
#: No document is taken more often.
MAX_EPOCHS = 2
SEED = 20
#: Bins that a range of keys is cut into, and the documents of one bin that a task may sort.
BINS, SORTED_ROWS = 1_000, 20_000


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for null.  Java's ``\\S`` excludes the same six characters."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def quality_weight(text: str) -> Column:
    """1 for plain prose, less the more markup symbols a text holds, at least 0.05."""
    symbols = letter_count(text, "#*$%&|<>") / F.greatest(F.length(text) / 8, F.lit(1.0))
    return F.coalesce(F.greatest(1 - symbols, F.lit(0.05)), F.lit(0.05))


def sampling_key(doc_id: str, weight: Column) -> Column:
    """``-ln(u) / weight`` for a uniform ``u`` from the document id."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), doc_id), 11) + 0.5) / float(1 << 53)
    return -F.log(u) / weight


def source_targets(sizes: DataFrame) -> DataFrame:
    """Adds ``target``: each source's words in the mix, from its ``source_size``.

    Sources share the mix by weight.  Targets stop at ``MAX_EPOCHS`` times a
    source's size, and the excess is shared again by weight.  That leaves all
    other sources at one common level per unit of weight.  Sources are walked
    by their limit per unit of weight; the level is the highest one found.
    The table has one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    everything = Window.partitionBy()
    walked = Window.orderBy("per_weight", "weight", F.col("source").isNull(), "source")
    before = walked.rowsBetween(Window.unboundedPreceding, -1)
    onwards = walked.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        MIX_SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    ) / F.sum("weight").over(onwards)
    return (
        sizes.withColumn("weight", F.get(weights, place % len(SOURCE_WEIGHTS)))
        .withColumn("limit", MAX_EPOCHS * F.col("source_size"))
        .withColumn("per_weight", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")))
        .select("source", "source_size", "target")
    )


def last_bins(sized: DataFrame, needs: DataFrame) -> DataFrame:
    """Per source the range of keys, ``low`` to ``high``, in which ``rest`` words are reached.

    ``before`` are the words below the range.  A range that holds more than
    ``SORTED_ROWS`` documents is cut again, unless they all have one key.
    """
    while needs.where((F.col("n") > SORTED_ROWS) & (F.col("low") < F.col("high"))).head(1):
        width = F.col("high") - F.col("low")
        place = F.when(width > 0, F.floor((F.col("key") - F.col("low")) / width * BINS)).otherwise(0)
        bins = (
            within(sized, needs)
            .groupBy("of", "rest", "before", F.least(place, F.lit(BINS - 1)).alias("bin"))
            .agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"), F.count("*").alias("n"))
        )
        until = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("bin"))
        reached = bins.withColumn("until", until).where(F.col("until") >= F.col("rest"))
        first = F.min(F.struct("bin", (F.col("until") - F.col("size")).alias("before"), "low", "high", "n")).alias("first")
        needs = stored(reached.groupBy("of", "rest").agg(first).select("of", "rest", "first.*").drop("bin"), "mix-bins")
    return needs


def within(sized: DataFrame, needs: DataFrame) -> DataFrame:
    """Documents whose key lies in the range of their source."""
    own = F.col("source").eqNullSafe(F.col("of")) & F.col("key").between(F.col("low"), F.col("high"))
    return sized.select("source", "size", "key").join(needs, own).drop("source")


def selection(sized: DataFrame) -> DataFrame:
    """Per source: ``target``, whole ``epochs``, and up to which key documents are taken once more.

    ``sized`` has ``source``, ``size`` and ``key`` per document and is read
    several times.  The document in which the target is reached is taken if
    that brings the sum nearer to it.  Documents are taken up to ``last_key``;
    where that is null, only those below ``first_key``.
    """
    sources = stored(
        sized.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.min("key").alias("low"), F.max("key").alias("high"), F.count("*").alias("n")
        ),
        "mix-sources",
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(source_targets(sources).withColumn("epochs", epochs), "mix-targets")
    rest = (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest")
    needs = targets.select(F.col("source").alias("of"), rest).where("rest > 0")
    ranges = sources.select("source", F.lit(0).cast("long").alias("before"), "low", "high", "n")
    needs = needs.join(ranges, F.col("source").eqNullSafe(F.col("of"))).drop("source")
    until = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("key"))
    last = (
        within(sized, last_bins(sized, needs))
        .groupBy("of", "key", "rest", "before")
        .agg(F.sum("size").alias("size"))
        .withColumn("until", until)
        .groupBy("of")
        .agg(
            F.max(F.when(F.col("until") - F.col("size") / 2 <= F.col("rest"), F.col("key"))).alias("last_key"),
            F.min("key").alias("first_key"),
        )
    )
    chosen = targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
    return stored(chosen.select("source", "source_size", "target", "epochs", "last_key", "first_key"), "mix-selection")


def copies(key: Column) -> Column:
    """How often the mix takes a document, from the columns of ``selection``."""
    once_more = F.coalesce(key <= F.col("last_key"), key < F.col("first_key"), F.lit(False))
    return (F.col("epochs") + once_more.cast("int")).cast("int")


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and sampling ``key`` of each document."""
    return docs.select(
        "doc_id", "source", word_count("text").alias("size"), sampling_key("doc_id", quality_weight("text")).alias("key")
    )


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and the words the mix takes from it.

    Null texts have no words; a null source is a source of its own, listed last.
    """
    sized = stored(sized_documents(docs), "mix-sizes")
    chosen = selection(sized).withColumnRenamed("source", "of")
    return sized.join(chosen, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies(F.col("key"))).alias("taken")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, repeated as often as they are taken."""
    chosen = selection(stored(sized_documents(docs), "mix-sizes")).withColumnRenamed("source", "of")
    # Packed rows can hold columns of any name.
    rows = docs.select(
        F.struct("*").alias("doc"), "source", sampling_key("doc_id", quality_weight("text")).alias("key")
    )
    return (
        rows.join(chosen, F.col("source").eqNullSafe(F.col("of")))
        .select("doc", F.explode(F.array_repeat(F.lit(1), copies(F.col("key")))))
        .select("doc.*")
    )
