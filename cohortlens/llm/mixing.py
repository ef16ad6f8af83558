"""Mix sources to target weights by Pareto order sampling.

A document that should appear e times on average gives floor(e) whole copies.
The rest comes from a sample in which its inclusion probability is the
fraction left, e - floor(e): documents are ranked by the odds of a random
number divided by the odds of that probability, and the lowest ranks are
taken until the source's words reach their target.  A document too long for
what is left is passed over.

No source is sorted in one task.  Documents fall into slots of the rank,
slot totals show in which slot the target lies, and only that slot's
documents are put in order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.corpus import WORD, read, stored

SLOTS = 4096
MOST_COPIES = 3
WEIGHTS = (1.0, 2.0, 3.0)
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words of a text, a word being a run without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """Share all words over the sources by weight; adds `target` to one row per source.

    Sources in code-point order, null last, take the weights in turn.  No
    target exceeds most_copies times its source's size; what a full source
    leaves is shared by the others, by weight.  Sources are visited in the
    order in which they fill up: the first one that stays below its limit
    fixes the words per unit of weight for itself and all after it.
    """
    limit = F.col("source_size") * F.lit(float(most_copies))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
    everything = Window.partitionBy()
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = (ranked.withColumn("limit", limit).withColumn("fills_at", F.col("limit") / F.col("weight"))
              .withColumns({"visit": F.row_number().over(order), "level": left / weight_left}))
    first_open = F.coalesce(F.min(F.when(F.col("fills_at") > F.col("level"), F.col("visit"))).over(everything),
                            F.lit(2**31 - 1))
    opened = levels.withColumn("first_open", first_open).withColumn(
        "open_level", F.max(F.when(F.col("visit") == F.col("first_open"), F.col("level"))).over(everything))
    target = F.when(F.col("visit") < F.col("first_open"), F.col("limit")).otherwise(
        F.col("weight") * F.col("open_level"))
    return opened.select(*sizes.columns, target.alias("target"))


def _by_source(rows: DataFrame, per_source: DataFrame, few: bool) -> DataFrame:
    """Add one-row-per-source columns to rows; null sources match.  Broadcasts them if the sources are few."""
    other = per_source.withColumnRenamed("source", "_source")
    joined = rows.join(F.broadcast(other) if few else other, rows["source"].eqNullSafe(other["_source"]), "left")
    return joined.drop("_source")


def _expected(sized: DataFrame, targets: DataFrame, most_copies: int, few: bool) -> DataFrame:
    """Add targets and `mean`, how often each document should appear on average.

    Within a source, mean grows with the document's preference, up to
    most_copies, and sizes times means add up to the target.  Documents are
    summed by preference; those with the highest ones reach the limit first,
    and the first that stays below it fixes the rate for itself and the rest.
    """
    levels = _by_source(sized.groupBy("source", "liked").agg(F.sum("size").alias("words")), targets, few)
    order = Window.partitionBy("source").orderBy(F.col("liked").desc())
    full = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("words") * F.col("liked")).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rates = levels.withColumn("rate", F.try_divide(F.col("target") - most_copies * full, rest))
    below = F.col("rate") * F.col("liked") <= most_copies
    # without such a document, all of them are taken most_copies times, or none if there are no words
    every = F.when(F.first("target") > 0, F.lit(float("inf"))).otherwise(0.0)
    rate = F.coalesce(F.max_by("rate", F.when(below, F.col("liked"))), every)
    planned = _by_source(sized, stored(targets.join(
        rates.groupBy(F.col("source").alias("_rated")).agg(rate.alias("rate")),
        F.col("source").eqNullSafe(F.col("_rated"))).drop("_rated")), few)
    return planned.withColumn("mean", F.greatest(F.least(F.col("liked") * F.col("rate"), F.lit(float(most_copies))),
                                                 F.lit(0.0)))


def _draw(usable: DataFrame, few: bool) -> DataFrame:
    """The rows to draw: in order of rank up to the first that no longer fits into its source's gap.

    usable holds the gap with every row, and rows that fit into it on their own.
    """
    # the slot in which each source fills its gap
    slots = usable.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"), F.first("gap").alias("gap"))
    running = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = slots.withColumn("until", F.sum("slot_size").over(running))
    cuts = stored(reached.groupBy("source").agg(
        F.coalesce(F.min(F.when(F.col("until") > F.col("gap"), F.col("slot"))), F.lit(SLOTS)).alias("cut"),
        F.coalesce(F.max(F.when(F.col("until") <= F.col("gap"), F.col("until"))), F.lit(0)).alias("sure")))

    # in that slot, take documents in order of rank while they fit
    placed = stored(_by_source(usable, cuts, few).where("slot <= cut"))
    in_order = Window.partitionBy("source").orderBy("place", "doc_id", "size", "row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    edge = placed.where("slot = cut").withColumn("until", F.col("sure") + F.sum("size").over(in_order))
    return placed.where("slot < cut").select("row", "source", "size").union(
        edge.where("until <= gap").select("row", "source", "size"))


def plan_copies(rows: DataFrame, weights: tuple[float, ...], most_copies: int, preference: Column | None,
                seed: int) -> DataFrame:
    """mix for rows that are told apart by a column `row`, which the result carries."""
    size = word_count(F.col("text"))
    liked = F.lit(1.0) if preference is None else preference.cast("double")
    # in steps of a sixteenth of an octave, so that the sums by preference stay few
    liked = F.pow(F.lit(2.0), F.round(F.log2(liked) * 16) / 16)
    # 52 random bits, in the middle of their step so that the odds are finite
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    sized = stored(rows.select("row", "doc_id", "source", size.alias("size"), draw.alias("draw"),
                               F.coalesce(liked, F.lit(1.0)).alias("liked")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, most_copies))
    few = targets.count() <= BROADCAST_SOURCES
    planned = _expected(sized, targets, most_copies, few)
    planned = planned.withColumn("whole", F.floor("mean").cast("long")).withColumn(
        "inclusion", F.col("mean") - F.col("whole"))
    # rank = odds(draw) / odds(inclusion), written as rank / (1 + rank) to lie in 0..1
    drawn_odds = F.col("draw") * (1 - F.col("inclusion"))
    place = F.try_divide(drawn_odds, drawn_odds + (1 - F.col("draw")) * F.col("inclusion"))
    ranked = stored(planned.withColumn("place", F.coalesce(place, F.lit(1.0))).select(
        "row", "doc_id", "source", "size", "source_size", "target", "whole", "place",
        F.least(F.floor(F.col("place") * SLOTS), F.lit(SLOTS - 1)).alias("slot")))

    # go down the ranking until no document fits into what is left of its source's target
    gaps = stored(ranked.groupBy("source").agg(
        (F.first("target") - F.sum(F.col("size") * F.col("whole"))).alias("gap")))
    unused = ranked.where((F.col("whole") < most_copies) & (F.col("size") > 0)).select(
        "row", "doc_id", "source", "size", "place", "slot")
    unused, drawn = stored(_by_source(unused, gaps, few)), []
    while not (usable := unused.where("size <= gap")).isEmpty():
        drawn.append(stored(_draw(usable, few)))
        taken = drawn[-1].groupBy(F.col("source").alias("_taken")).agg(F.sum("size").alias("taken"))
        gaps = stored(gaps.join(taken, F.col("source").eqNullSafe(F.col("_taken")), "left").select(
            "source", (F.col("gap") - F.coalesce("taken", F.lit(0))).alias("gap")))
        # gaps only shrink: what is twice as long as one can't fill or close it any more
        left = unused.drop("gap").join(drawn[-1].select("row"), "row", "left_anti")
        unused = stored(_by_source(left, gaps, few).where("size < 2 * gap"))

    # one more document per source closes the gap that is left, if one fits better than none
    off = F.abs(F.col("size") - F.col("gap"))
    closing = unused.where(off < F.col("gap")).groupBy("source").agg(
        F.min(F.struct(off.alias("off"), "place", "doc_id", "row"))["row"].alias("row")).select("row")
    extra = reduce(DataFrame.union, [d.select("row") for d in drawn], closing)
    result = ranked.join(extra.withColumn("extra", F.lit(1)), "row", "left")
    return result.select("row", "doc_id", "size", "source_size", "target",
                         (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES,
        preference: Column | None = None, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, size (words), source_size, target (words of its source in
    the mix) and copies, one row per row of docs.  preference, a positive
    number per document, makes some documents of a source likelier than
    others; without it all are alike.  The result is the same in every run.
    A null or empty text has size 0.  Rows may repeat or share a doc_id; each
    is drawn on its own.  Other columns are not read.
    """
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    return plan_copies(rows, weights, most_copies, preference, seed).drop("row")


def by_length(text: Column) -> Column:
    """A preference for longer documents, by the logarithm of their bytes: a short one teaches little."""
    return F.log2(F.coalesce(F.octet_length(text), F.lit(0)) + 2)


def mixed_sources(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weigh the sources 1, 2, 3 in turn and show how many words the mix takes of each document."""
    return mix(read(spark, table_dir, "documents"), preference=by_length(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def take_mix(docs: DataFrame) -> DataFrame:
    """docs as the mix takes them: each row as often as its copies say, columns unchanged.

    Longer documents are likelier.  Rows are told apart by a key of their own,
    so they may share a doc_id or have none.
    """
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    rows = keyed.select(F.col("_row").alias("row"), "doc_id", "source", "text")
    copies = plan_copies(rows, WEIGHTS, MOST_COPIES, by_length(F.col("text")), 0).where("copies > 0")
    joined = keyed.join(copies.select(F.col("row").alias("_row"), F.col("copies").alias("_copies")), "_row")
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
