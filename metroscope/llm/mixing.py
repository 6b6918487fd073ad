"""Mixing document sources to target weights with an exact splitting tree.

Every source gets a target number of words. Its documents are hashed into blocks,
and the number of blocks that make up the target is the source's quota. A splitting
tree divides these quotas among output shards: each node gives a random half of its
blocks to either side, so the number of blocks of each source in a shard follows the
multivariate hypergeometric law of one global shuffle, while all shards hold the same
number of blocks, give or take one a level. Each shard then draws its quotas from the
sources' blocks in a permuted order, where no other shard draws, and is shuffled on
its own.

Everything is built from DataFrame expressions. The tree holds counts only, one per
node and source. Blocks and shards grow in number with the corpus, not in size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroscope.llm.tables import WORD_PATTERN, read_table
from metroscope.sources.files import store

WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
#: Blocks of a source, and levels of the tree, at least; more where blocks or shards would exceed these words.
BLOCKS = 256
SHARD_LEVELS = 4
BLOCK_WORDS = 1 << 22
SHARD_WORDS = 1 << 28


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """``source, place, source_size, target`` for documents with a ``source`` and a ``size``.

    Sources in code-point order, null last, take the weights in turn and share
    the total size by them. A share stops at ``max_passes`` times its source's
    size and the excess goes to the others by weight. In order of size per
    weight the stopped sources come first, so one running sum finds them all.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * max_passes
    by_room = Window.orderBy(F.col("room"), F.col("place"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sources.withColumn("place", place)
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (F.col("place") % len(weights) + 1).cast("int")))
            .withColumn("room", cap / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum(cap).over(before), F.lit(0)))
                        / F.sum("weight").over(onward))
            .withColumn("level", F.max(F.when(F.col("room") > F.col("level"), F.col("level")))
                        .over(everything))
            .select("source", "place", "source_size",
                    F.least(cap.cast("double"),
                            F.coalesce(F.col("weight") * F.col("level"), cap.cast("double")))
                    .alias("target")))


def _order(seed: int, *parts: str) -> Column:
    return F.xxhash64(F.lit(seed), *parts)


def block_quotas(blocks: DataFrame, seed: int) -> DataFrame:
    """Blocks with their place ``at`` in the source's permuted order, and the source's ``quota``.

    The quota is the number of blocks that reach the target, whole passes over the
    source included. ``rest`` are the words due after the whole passes, ``before``
    those of the blocks that come first.
    """
    mine = Window.partitionBy("place")
    order = mine.orderBy(_order(seed, "place", "block"), "block")
    passes = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    return (blocks.withColumn("passes", passes.cast("long"))
            .withColumn("rest", F.round("target").cast("long") - F.col("passes") * F.col("source_size"))
            .withColumn("at", F.row_number().over(order) - 1)
            .withColumn("before", F.sum("block_size").over(order.rowsBetween(Window.unboundedPreceding, 0))
                        - F.col("block_size"))
            .withColumn("many", F.count("*").over(mine))
            .withColumn("quota", F.col("passes") * F.col("many")
                        + F.sum((F.col("before") < F.col("rest")).cast("long")).over(mine)))


def split_half(counts: Column, *key: Column) -> Column:
    """How many of ``counts`` (blocks per source) go to one side when half of all blocks do, at random.

    Blocks are passed one by one and taken with the chance that the places left
    still have, which gives the multivariate hypergeometric law. ``key`` seeds the draw.
    """
    zero = F.lit(0).cast("long")
    total = F.aggregate(counts, zero, lambda a, c: a + c)
    state = lambda due, left, got: F.struct(due.alias("due"), left.alias("left"), got.alias("got"))

    def pass_block(s: Column, block: Column, source: Column) -> Column:
        taken = (F.pmod(F.xxhash64(*key, source, block), s["left"]) < s["due"]).cast("long")
        return state(s["due"] - taken, s["left"] - 1, s["got"] + taken)

    def pass_source(s: Column, source: Column) -> Column:
        blocks = F.slice(F.sequence(zero, F.get(counts, source)), 2, F.get(counts, source).cast("int"))
        after = F.aggregate(blocks, state(s["due"], s["left"], zero), lambda t, b: pass_block(t, b, source))
        return F.transform(F.array(after), lambda t: state(t["due"], t["left"], F.concat(s["got"], F.array(t["got"]))))[0]
    sources = F.transform(counts, lambda _, i: i)
    return F.aggregate(sources, state(F.ceil(total / 2), total, F.array().cast("array<long>")), pass_source,
                       lambda s: s["got"])


def shard_quotas(quotas: DataFrame, levels: int = SHARD_LEVELS, seed: int = 7) -> DataFrame:
    """``place, shard, quota``: the blocks of each source that each of 2**levels shards draws.

    ``quotas`` holds ``place, quota`` per source. Its counts are split level by level.
    """
    tree = (quotas.agg(F.array_sort(F.collect_list(F.struct("place", "quota"))).alias("sources"))
            .select(F.lit(0).cast("long").alias("node"), F.col("sources.place").alias("places"),
                    F.col("sources.quota").alias("counts")))
    for level in range(levels):
        tree = (tree.withColumn("half", split_half(F.col("counts"), F.lit(seed + level), F.col("node")))
                .select("node", "places", F.posexplode(F.array(
                    "half", F.zip_with("counts", "half", lambda c, h: c - h))).alias("side", "counts"))
                .select((F.col("node") * 2 + F.col("side")).alias("node"), "places", "counts"))
    return (tree.select(F.col("node").alias("shard"), F.explode(F.arrays_zip("places", "counts")).alias("q"))
            .select(F.col("q.places").alias("place"), "shard", F.col("q.counts").alias("quota")))


def draw_blocks(blocks: DataFrame, shards: DataFrame) -> DataFrame:
    """``place, block, block_size, passes, open, shards`` for every block that a shard draws.

    Shards draw one after the other from a source's permuted blocks, over again after
    the last one. ``passes`` counts whole draws. The draw that reaches the target may
    take a part of its block: ``open`` words. ``shards`` lists the shards by draw.
    """
    upto = F.sum("quota").over(Window.partitionBy("place").orderBy("shard"))
    draws = (shards.withColumn("upto", upto).where("quota > 0")
             .select("place", "shard", F.explode(F.sequence(F.col("upto") - F.col("quota"), F.col("upto") - 1)).alias("draw")))
    sources = blocks.select("place", "many").distinct()
    draws = draws.join(sources, "place").select("place", "shard", "draw", (F.col("draw") % F.col("many")).alias("at"))
    part = (F.col("draw") >= F.col("passes") * F.col("many")) & (F.col("before") + F.col("block_size") > F.col("rest"))
    return (blocks.join(draws, ["place", "at"]).groupBy("place", "block", "block_size")
            .agg(F.sum((~part).cast("long")).alias("passes"),
                 F.max(F.when(part, F.col("rest") - F.col("before")).otherwise(0)).alias("open"),
                 F.array_sort(F.collect_list(F.struct("draw", "shard"))).getField("shard").alias("shards")))


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES,
             blocks: int = BLOCKS, levels: int = SHARD_LEVELS, seed: int = 7) -> DataFrame:
    """How much of every document of ``docs(doc_id, text, source, ...)`` the mix takes.

    Returns ``doc_id, source, size, source_size, target, taken, shards``. Sizes
    are word counts (null text: 0). ``taken`` counts repeats; a source's taken
    words add up to its rounded target, with the last document drawn cut at the
    end. ``shards`` lists the shard of each pass that takes words of the document. Repeated rows count and are
    taken one by one; sources of size 0 take nothing; an empty table gives no
    rows. The same rows give the same mix in any order or partitioning. ``blocks`` and
    ``levels`` are the least numbers of a source's blocks and of the tree's levels.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sized = store(docs.select("doc_id", "source", size.alias("size")), "mix-sizes")
    targets = store(source_targets(sized, weights, max_passes), "mix-targets")
    words = targets.agg(F.sum("source_size")).first()[0] or 0
    levels = max(levels, (words // SHARD_WORDS).bit_length())
    x, t = sized.alias("x"), targets.alias("t")
    many = F.greatest(F.lit(blocks), F.ceil(F.col("source_size") / BLOCK_WORDS))
    placed = (x.join(t, F.col("x.source").eqNullSafe(F.col("t.source")))
              .select("x.*", "place", "source_size", "target", F.pmod(_order(seed, "doc_id"), many).alias("block")))
    quotas = store(block_quotas(placed.groupBy("place", "block", "source_size", "target")
                                .agg(F.sum("size").alias("block_size")), seed), "mix-blocks")
    shards = store(shard_quotas(quotas.select("place", "quota").distinct(), levels, seed), "mix-shards")
    drawn = store(draw_blocks(quotas, shards), "mix-draws")
    rows = placed.join(drawn, ["place", "block"], "left").fillna(0, ["passes", "open"])
    cut = F.col("open") > 0
    inside = Window.partitionBy("place", "block").orderBy(_order(seed + 1, "doc_id"), "doc_id")
    partly = rows.where(cut).withColumn("open", F.col("open") - F.coalesce(
        F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    extra = F.greatest(F.lit(0), F.least("size", "open"))
    taken = F.col("passes") * F.col("size") + extra
    passes = (F.col("passes") + (extra > 0).cast("int")).cast("int")
    return (rows.where(~cut).unionByName(partly)
            .select("doc_id", "source", "size", "source_size", "target",
                    taken.alias("taken"),
                    F.when(taken > 0, F.slice("shards", 1, passes))
                    .otherwise(F.array().cast("array<long>")).alias("shards")))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES,
                  seed: int = 7) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as the mix takes them, shuffled shard by shard.

    Copies are whole documents: a document cut at the end of its source's quota
    is kept if at least half of it was taken. Documents without words are left out.
    Rows are told apart by id, source and text, so ids may be null or repeated.
    """
    keyed = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "source", "text").alias("row"))
    plan = (mix_plan(keyed.select(F.col("row").alias("doc_id"), "document.source", "document.text"), weights,
                     max_passes, seed=seed)
            .where("size > 0").groupBy(F.col("doc_id").alias("row"))
            .agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies"),
                 F.max("shards").alias("shards"))
            .where("copies > 0"))
    return (keyed.join(plan, "row")
            .withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .withColumn("shard", F.coalesce(F.get("shards", F.col("pass") - 1), F.lit(0)))
            .withColumn("spread", F.pmod(_order(seed, "row", "pass"), F.lit(64)))
            .repartition("shard", "spread")
            .sortWithinPartitions("shard", _order(seed + 2, "row", "pass"))
            .select("document.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when all sources are mixed by weight."""
    return (mix_plan(read_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "shards"))
