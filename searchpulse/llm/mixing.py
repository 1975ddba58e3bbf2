"""Mix sources into a training set by weight, with built-in Spark functions only.

Each source's weight gives the words that the mix takes from it. Its documents
are dealt by hash into blocks. A source that must give more than it has is taken
whole as often as that fits, then in part: block after block in a random order,
and those documents of the last block that still fit the target.

The drawn blocks are then spread over output shards by a splitting tree. At the
root stand all draws. Each node sends a random, exactly half-sized subset to
either side, so that the number of blocks a side gets from each source is a
multivariate-hypergeometric draw, and no block is lost or given twice. Within a
shard, documents are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchpulse.llm.texts import documents
from searchpulse.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Documents per block, on average; and the weights that sources take in turn.
BLOCK_DOCUMENTS = 2048
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Output shards there are at least, and the words that one holds at most, on average.
LEAST_SHARDS, SHARD_WORDS = 16, 50_000_000
#: Sources up to this many are joined by broadcast; beyond it, by shuffle.
MOST_BROADCAST = 100_000


def draw(seed: int, *columns: Column | str) -> Column:
    """A random but repeatable number for a row."""
    return F.xxhash64(F.lit(seed), *columns)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sizes`` (one row per ``source`` with its ``source_size``) with each source's ``target`` words.

    Sources take the ``weights`` in turn, by code point with NULL last, and share
    the words of all. No target exceeds ``most_repeats`` times its source; what is
    over goes to the others by weight. So a target is the weight times one common
    rate, or that limit if it is less. Sources reach their limit in the order of
    size over weight, which gives the rate from running sums over one row per source.
    """
    limit = most_repeats * F.col("source_size")
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    rate = (F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", weight).withColumn("rate", rate)
        .withColumn("rate", F.max(F.when(F.col("rate") * F.col("weight") <= limit, F.col("rate"))).over(whole))
        .withColumn("target", F.least(F.coalesce(F.col("rate") * F.col("weight"), limit), limit).cast("double"))
        .drop("weight", "rate")
    )


def mix_sources(docs: DataFrame, shards: int | None = None, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = 1) -> DataFrame:
    """How often each document goes into the mix, and to which shards.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words of the
    source in the mix), ``taken`` (words the mix takes from the document, repeats
    counted) and ``shards`` (one entry per time that it is taken). A NULL source is
    a source of its own. Texts without words have size 0 and go wherever their
    block goes. Repeated rows are taken or left together. Reruns agree.
    """
    sized = materialize(docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    plan = materialize(
        source_targets(totals, weights, most_repeats).select(
            "source", "source_size", "target", F.ceil(F.col("n") / BLOCK_DOCUMENTS).alias("n_blocks"),
            F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)).alias("rounds"),
        ).withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size"))
    )
    dealt = sized.join(F.broadcast(plan) if plan.count() <= MOST_BROADCAST else plan, sized["source"].eqNullSafe(plan["source"]), "inner").select(
        "doc_id", sized["source"], "size", "source_size", "target", "rounds", "rest",
        F.pmod(draw(seed, "doc_id"), F.col("n_blocks")).alias("block"), draw(seed + 1, "doc_id").alias("turn"),
    )
    blocks = dealt.groupBy("source", "block").agg(F.sum("size").alias("block_size"), F.first("rounds").alias("rounds"), F.first("rest").alias("rest"))
    in_order = Window.partitionBy("source").orderBy(draw(seed + 2, "block"), "block")
    blocks = materialize(
        blocks.withColumn("gap", F.col("rest") - F.sum("block_size").over(in_order) + F.col("block_size"))
        .withColumn("part", F.when(F.col("gap") <= 0, "none").when(F.col("gap") >= F.col("block_size"), "whole").otherwise("some"))
    )
    if shards is None:
        shards = max(LEAST_SHARDS, int((plan.agg(F.sum("target")).first()[0] or 0) // SHARD_WORDS))
    placed = spread(blocks, shards, seed + 3)
    by_block = [dealt["source"].eqNullSafe(placed["source"]), dealt["block"] == placed["block"]]
    held = dealt.join(placed, by_block, "inner").select(dealt["*"], "gap", "part", "places")
    chosen = fill_gap(held.where("part = 'some'"))
    rest = held.where("part <> 'some'").withColumn("extra", (F.col("part") == "whole").cast("int"))
    times = (F.col("rounds") + F.col("extra")).cast("int")
    return chosen.unionByName(rest).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), F.slice("places", F.lit(1), times).alias("shards")
    )


def fill_gap(docs: DataFrame) -> DataFrame:
    """Choose documents of partly taken blocks: each that still fits the block's gap, then
    the smallest one left if that brings the sum nearer. Long documents come first, as
    they could not fill what short ones leave; those of about one length are in random order.

    A block has a bounded number of documents, so they can be gone through in one row.
    """
    block = ["source", "block"]
    sizes = docs.groupBy(*block, "turn", "doc_id").agg(F.sum("size").alias("size"), F.first("gap").alias("gap"))
    power = -F.length(F.bin("size"))
    held = sizes.groupBy(*block).agg(F.first("gap").cast("double").alias("gap"), F.array_sort(F.collect_list(F.struct(power.alias("power"), "turn", "doc_id", "size"))).alias("docs"))
    state = lambda gap, taken: F.struct(gap.cast("double").alias("gap"), taken.alias("taken"))
    fill = lambda s, d: F.when(d["size"] <= s["gap"], state(s["gap"] - d["size"], F.concat(s["taken"], F.array(d["doc_id"])))).otherwise(s)
    none = F.array().cast(f"array<{docs.schema['doc_id'].dataType.simpleString()}>")
    held = held.withColumn("s", F.aggregate("docs", state(F.col("gap"), none), fill))
    left = F.filter("docs", lambda d: ~F.array_contains("s.taken", d["doc_id"]))
    held = held.withColumn("next", F.array_min(F.transform(left, lambda d: F.struct(d["size"], d["turn"], d["doc_id"]))))
    nearer = F.col("next.size") - F.col("s.gap") < F.col("s.gap")
    taken = F.when(nearer, F.concat("s.taken", F.array("next.doc_id"))).otherwise(F.col("s.taken"))
    chosen = held.select(F.col("source").alias("of"), F.explode(taken).alias("id"))
    return docs.join(chosen, docs["source"].eqNullSafe(chosen["of"]) & (docs["doc_id"] == chosen["id"]), "left").select(
        docs["*"], F.col("id").isNotNull().cast("int").alias("extra")
    )


def spread(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """``blocks`` with ``places``, the shard of each time that a block is taken.

    Works on one row per draw of a block, which are few beside the documents. A
    node over ``n`` shards sends the share of ``n // 2`` of them to the left.
    """
    times = F.col("rounds") + (F.col("part") != "none").cast("int")
    draws = blocks.where(times > 0).select("source", "block", F.explode(F.sequence(F.lit(1), times.cast("int"))).alias("time")).withColumn("low", F.lit(0)).withColumn("n", F.lit(shards))
    for level in range(max(0, (shards - 1).bit_length())):
        node = Window.partitionBy("low", "n")
        rank = F.row_number().over(node.orderBy(draw(seed + level, "source", "block", "time"), "source", "block", "time"))
        half = F.floor(F.col("n") / 2).cast("int")
        # A rest that can't be halved goes left or right by chance.
        left = F.floor(F.count(F.lit(1)).over(node) * half / F.col("n") + F.pmod(draw(seed + level, "low"), F.lit(1000)) / 1000)
        draws = draws.withColumn("left", (rank <= left) & (half > 0)).select(
            "source", "block", "time", F.when(F.col("left"), F.col("low")).otherwise(F.col("low") + half).alias("low"), F.when(F.col("left"), half).otherwise(F.col("n") - half).alias("n")
        )
    places = draws.groupBy(F.col("source").alias("of"), F.col("block").alias("in")).agg(F.transform(F.array_sort(F.collect_list(F.struct("time", "low"))), lambda x: x["low"]).alias("places"))
    none = F.expr("CAST(array() AS array<int>)")
    joined = blocks.join(places, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")), "left")
    return materialize(joined.select("source", "block", "gap", "part", F.coalesce("places", none).alias("places")))


def written_mix(docs: DataFrame, mix: DataFrame, seed: int = 1) -> DataFrame:
    """The mix itself: the columns of ``docs`` and of ``mix`` for each time that a
    document is taken, with its ``shard``. A shard's rows lie in one partition,
    shuffled. Columns of ``docs`` that ``mix`` has too are left out."""
    own = [c for c in docs.columns if c == "doc_id" or c not in (*mix.columns, "shard")]
    drawn = docs.select(own).join(mix, "doc_id").withColumn("shard", F.explode("shards")).drop("shards")
    return drawn.repartitionByRange("shard").sortWithinPartitions("shard", draw(seed + 4, "doc_id", "shard"))


def mixing_query(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources by weight takes."""
    return mix_sources(documents(spark, folder))
