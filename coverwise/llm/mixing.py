"""Interleave sources in the order of a proportionate-fair (Pfair) schedule.

The texts of each source are cut into blocks of equal size. In a schedule of ``PERIOD``
slots a source has a whole number of slots, its target weight. Its ``k``-th block of the
period may not run before slot ``floor(k / weight)`` and must run before
``ceil((k + 1) / weight)``. Taking the released block with the earliest deadline in every
slot meets all deadlines, so at any point no source is a whole block ahead of or behind
its weight. The schedule repeats, so one period orders any amount of data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverwise.operators.broadcast import broadcast_if_small
from coverwise.session import run_dir, stored
from coverwise.sources.tables import read_table

BLOCK_CHARACTERS = 100_000
PERIOD = 1_000
# Without given weights a source weighs its size to this power, which lifts small sources.
TEMPERATURE = 0.7
CHUNK_ROWS = 5_000


def source_weights(sizes: DataFrame, weights: dict[str, float] | None = None, period: int = PERIOD) -> DataFrame:
    """Add to ``sizes`` (``source``, ``size``) the slots of each source in a period, one at least: ``share``, ``period``.

    A source that ``weights`` lacks weighs as little as the smallest weight there.
    """
    weight = F.pow(F.col("size").cast("double"), TEMPERATURE)
    if weights:
        given = F.create_map(*[x for pair in weights.items() for x in map(F.lit, pair)])
        weight = F.coalesce(F.element_at(given, F.coalesce("source", F.lit(""))), F.lit(min(weights.values()))).cast("double")
    every = Window.partitionBy(F.lit(0))
    weighed = sizes.withColumn("_w", weight).withColumn("_n", F.count("*").over(every))
    # One slot each, and the rest by weight, rounded so that all slots are given out.
    free = F.greatest(F.lit(period), F.col("_n") * 4) - F.col("_n")
    ends = F.round(free * F.sum("_w").over(every.orderBy(F.col("source").asc_nulls_first())) / F.sum("_w").over(every))
    ended = weighed.withColumns({"period": (free + F.col("_n")).cast("long"), "_end": ends.cast("long")})
    before = F.coalesce(F.lag("_end").over(every.orderBy(F.col("source").asc_nulls_first())), F.lit(0))
    return ended.withColumn("share", F.col("_end") - before + 1).drop("_w", "_n", "_end")


def fair_schedule(weighed: DataFrame) -> DataFrame:
    """One period of the schedule for ``source``, ``share``, ``period``: rows (``source``, ``nth``, ``slot``)."""
    listed = weighed.groupBy("period").agg(F.sort_array(F.collect_list(F.struct("source", "share"))).alias("sources"))

    def step(state, slot):
        share = lambda i: F.get("sources", i)["share"]
        due = F.transform(
            state["taken"],
            lambda taken, i: F.when(
                (taken < share(i)) & (F.floor(taken * F.col("period") / share(i)) <= slot),
                F.struct(F.ceil((taken + 1) * F.col("period") / share(i)).alias("deadline"), i.alias("source")),
            ),
        )
        chosen = F.array_min(due)["source"]
        return F.struct(
            F.transform(state["taken"], lambda taken, i: F.when(i == chosen, taken + 1).otherwise(taken)).alias("taken"),
            F.concat(state["order"], F.array(chosen)).alias("order"),
        )

    start = F.struct(F.transform("sources", lambda _: F.lit(0).cast("long")).alias("taken"), F.array().cast("array<int>").alias("order"))
    slots = listed.select("sources", F.posexplode(F.aggregate(F.sequence(F.lit(0).cast("long"), F.col("period") - 1), start, step)["order"]).alias("slot", "index"))
    own = Window.partitionBy("index").orderBy("slot")
    return slots.select(F.get("sources", F.col("index"))["source"].alias("source"), (F.row_number().over(own) - 1).cast("long").alias("nth"), F.col("slot").cast("long").alias("slot"))


def mixed_order(docs: DataFrame, folder: str, weights: dict[str, float] | None = None, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """Add to every document its place in the mix.

    ``block``      number of the block of its source in which its text starts
    ``slot``       when that block comes
    ``on_target``  whether all sources still have blocks then; later slots go to the
                   sources that have texts left, in the same proportions

    No document is dropped or repeated. Within a source the order is random but fixed (a
    hash of ``doc_id``); equal rows stand together. A null source is a source; a null text has one
    character. Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("block", "slot", "on_target")
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long") + 1
    sizes = docs.groupBy("source").agg(F.sum(size).alias("size"), F.count("*").alias("rows"))
    weighed = stored(source_weights(sizes, weights), f"{folder}/weights")
    until = F.min(F.ceil(F.col("size") / block_characters / F.col("share"))).over(Window.partitionBy(F.lit(0)))
    about = weighed.select(F.col("source").alias("_source"), F.col("share").alias("_share"), F.col("period").alias("_period"), F.ceil(F.col("rows") / CHUNK_ROWS).alias("_chunks"), (until * F.col("period")).alias("_until"))
    schedule = stored(fair_schedule(weighed), f"{folder}/schedule").select(F.col("source").alias("_of"), F.col("nth").alias("_nth"), F.col("slot").alias("_at"))

    # Characters before a text in its source: those of earlier chunks, then those of its own chunk.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    rows = docs.withColumns({"_size": size, "_draw": draw}).join(broadcast_if_small(about, 100), F.col("source").eqNullSafe(F.col("_source")))
    rows = rows.withColumn("_chunk", F.floor(F.col("_draw") * F.col("_chunks"))).drop("_source", "_chunks")
    totals = rows.groupBy(F.col("source").alias("_from"), F.col("_chunk").alias("_part")).agg(F.sum("_size").alias("_total"))
    totals = totals.withColumn("_before", F.sum("_total").over(Window.partitionBy("_from").orderBy("_part")) - F.col("_total")).drop("_total")
    totals = broadcast_if_small(stored(totals, f"{folder}/chunks"), 100)
    rows = rows.join(totals, F.col("source").eqNullSafe(F.col("_from")) & (F.col("_chunk") == F.col("_part")))
    within = F.sum("_size").over(Window.partitionBy("source", "_chunk").orderBy("_draw", "doc_id", "_size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")
    rows = rows.withColumn("block", F.floor((F.col("_before") + within) / block_characters))
    rows = rows.join(broadcast_if_small(schedule, 100), F.col("source").eqNullSafe(F.col("_of")) & (F.col("block") % F.col("_share") == F.col("_nth")))
    slot = F.floor(F.col("block") / F.col("_share")) * F.col("_period") + F.col("_at")
    return rows.withColumns({"slot": slot, "on_target": slot < F.col("_until")}).select(*docs.columns, "block", "slot", "on_target")


def mixed_documents(docs: DataFrame, folder: str, weights: dict[str, float] | None = None) -> DataFrame:
    """All documents in the order of the mix, unchanged. Written as files, they keep that order."""
    placed = mixed_order(docs, folder, weights)
    return placed.repartitionByRange("slot", "block", "doc_id").sortWithinPartitions("slot", "block", "doc_id").select(*docs.columns)


def run_mixed_order(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix that gives small sources more weight."""
    placed = mixed_order(read_table(spark, folder, "documents").select("doc_id", "source", "text"), run_dir(spark, "mix"))
    return placed.select("doc_id", "source", "block", "slot", "on_target")
