"""Mixing sources to target weights, and dealing the mix over output shards.

Every document has a fixed place in a random order of its source, given by a
hash. A source that has to shrink or grow to its target takes each document the
same whole number of times, and those up to some place in the order once more. What is
then missing, since the next document is too long, comes from shorter ones after it.

The documents of a source, in that order, form blocks. A splitting tree deals
all blocks: each node gives a random half of what it has to either side, which
splits every source's quota as a multivariate hypergeometric draw, and the
leaves are the shards. So each shard holds close to the whole mix in small.
Everything is aggregates and joins with a table of one row for each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanforge.llm.texts import saved, table

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
# There are 2**SHARD_LEVELS shards at least, and more once they would exceed SHARD_WORDS.
SHARD_LEVELS = 4
SHARD_WORDS = 1 << 26
BLOCKS_PER_SHARD = 32
SLICES = 4_096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``sizes`` (source, source_size) with each source's target.

    Sources in code point order, null last, get the weights in turn, and share
    the sum of all sizes by weight. No target exceeds ``most`` times its source's
    size; the excess goes to the others by weight. In order of the share at which
    a source is full, the full ones come first, so one running sum finds them.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fullest = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before, onwards = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = (sizes.withColumn("_weight", weight).withColumn("_most", F.col("source_size") * most)
              .withColumn("_full_at", F.col("_most") / F.col("_weight"))
              .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0)))
              .withColumn("_share", F.col("_left") / F.sum("_weight").over(onwards))
              .withColumn("_full", F.col("_full_at") <= F.col("_share")))
    # The first source that is not full sets the share of all that follow; theirs are smaller.
    share = F.max(F.when(~F.col("_full"), F.col("_share"))).over(everything)
    target = F.when(F.col("_full"), F.col("_most").cast("double")).otherwise(share * F.col("_weight"))
    return ranked.withColumn("target", target).select("source", "source_size", "target")


def deal_blocks(blocks: DataFrame, levels: int = SHARD_LEVELS) -> DataFrame:
    """``blocks`` (source, block, copy) with the shard of each, from 0 to 2**levels - 1."""
    dealt = blocks.withColumn("shard", F.lit(0))
    for level in range(levels):
        shuffled = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(level), "source", "block", "copy"),
                                                       "source", "block", "copy")
        dealt = dealt.withColumn("shard", F.col("shard") * 2 + F.ntile(2).over(shuffled) - 1)
    return dealt


def fill(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (source, rest, start, longest, ranges) after one more range of places.

    Of a source's documents after ``start`` that are no longer than ``longest``,
    the range takes as many, in order, as fit into ``rest`` words. Words are
    summed by slice first, so only the slice where they run out is sorted.
    """
    slice_of = F.floor(F.col("place") * SLICES)
    fitting = (sized.alias("d").join(wanted.alias("w"), F.col("d.source").eqNullSafe(F.col("w.source")))
               .where("place > start and size <= longest").select("d.*", "rest"))
    running = Window.partitionBy("source").orderBy("slice")
    last = (fitting.groupBy("source", "rest", slice_of.alias("slice")).agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(running) - F.col("words"))
            .where("before <= rest and before + words > rest"))
    within = Window.partitionBy("d.source").orderBy("place")
    ends = (fitting.alias("d").join(last.alias("l"), F.col("d.source").eqNullSafe(F.col("l.source"))
                                    & (slice_of == F.col("slice")))
            .withColumn("upto", F.col("before") + F.sum("size").over(within))
            .groupBy("d.source").agg(
                F.max(F.when(F.col("upto") <= F.col("l.rest"), F.struct("place", "upto"))).alias("end"),
                F.first("slice").alias("slice"), F.first("before").alias("before")))
    # With no document of the slice taken, the range ends just before the slice.
    end = F.coalesce("end.place", F.col("slice") / SLICES - 1e-12, F.lit(1.0))
    left = F.col("rest") - F.coalesce("end.upto", "before", "rest")
    return (wanted.alias("w").join(ends.alias("e"), F.col("w.source").eqNullSafe(F.col("e.source")), "left")
            .select("w.source", left.alias("rest"), F.greatest(end, "start").alias("start"), left.alias("longest"),
                    F.concat("ranges", F.array(F.struct(F.col("start").alias("after"), end.alias("upto"), "longest")))
                    .alias("ranges")))


def mixed(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source",
          weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``docs`` with ``mix`` (in place of a column of that name): size, source_size, target, taken and shards.

    ``shards`` has one entry for each time the mix takes the document, so it is
    empty for a document left out; ``taken`` is size times that number. Null
    sources are one source. Rows with equal key and size are taken alike. An empty
    text has size 0 and is taken as often as its place says. The same rows always
    give the same mix. An empty table gives an empty mix.
    """
    # place: 0 to 1 in the random order of the source.
    place = F.shiftrightunsigned(F.xxhash64(F.col(key), size), 11) / F.lit(float(1 << 53))
    sized = saved(docs.select(F.col(source).alias("source"), size.alias("size"), place.alias("place")), "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-12), F.lit(0)).cast("int")
    targets = saved(targets.withColumn("copies", copies), "mix-targets")

    wanted = targets.select("source", (F.col("target") - F.col("copies") * F.col("source_size")).alias("rest"),
                            F.lit(-1.0).alias("start"), F.lit(float("inf")).alias("longest"),
                            F.array().cast("array<struct<after: double, upto: double, longest: double>>").alias("ranges"))
    left, before = None, -1.0
    while left != before:  # each round takes at least one document where one still fits
        wanted, before = saved(fill(sized, wanted), "mix-ranges"), left
        left = wanted.agg(F.sum("rest")).first()[0]

    words = targets.agg(F.sum("source_size")).first()[0] or 0
    levels = max(SHARD_LEVELS, (words // shard_words).bit_length())
    # Quotas: blocks of about equal size, more of them for a source that gives more.
    block = F.sum("target").over(Window.partitionBy()) / ((1 << levels) * BLOCKS_PER_SHARD)
    blocks = F.greatest(F.lit(1), F.coalesce(F.ceil(F.try_divide(F.col("source_size"), block)), F.lit(1))).cast("int")
    plan = saved(targets.alias("t").join(wanted.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")))
                 .select("t.*", "ranges").withColumn("blocks", blocks), "mix-plan")
    units = (plan.select("source", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), "copies", "ranges", "blocks")
             .select("source", "block", F.explode(F.expr("sequence(0, copies)")).alias("copy"), "copies", "ranges", "blocks"))
    reached = (F.col("copy") < F.col("copies")) | (F.col("block") / F.col("blocks") <= F.col("ranges")[0]["upto"])
    dealt = deal_blocks(units.where(reached).select("source", "block", "copy"), levels).unionByName(
        # Blocks after the first range give few documents; those follow their block's number.
        units.where(~reached).select("source", "block", "copy", F.pmod("block", F.lit(1 << levels)).cast("int").alias("shard")))
    in_order = lambda items, field: F.transform(F.array_sort(F.collect_list(items)), lambda u: u[field])
    shards = saved(dealt.groupBy(F.col("source").alias("_of"), F.col("block").alias("_block"))
                   .agg(in_order(F.struct("copy", "shard"), "shard").alias("_shards")), "mix-shards")

    more = F.exists("_plan.ranges", lambda r: (F.col("_place") > r["after"]) & (F.col("_place") <= r["upto"])
                    & (F.col("_size") <= r["longest"]))
    taken = F.col("_plan.copies") + more.cast("int")
    return (docs.withColumn("_size", size).withColumn("_place", place)
            .join(plan.select(F.struct("*").alias("_plan")), F.col(source).eqNullSafe(F.col("_plan.source")))
            .join(shards, F.col(source).eqNullSafe(F.col("_of"))
                  & (F.floor(F.col("_place") * F.col("_plan.blocks")) == F.col("_block")), "left")
            .withColumn("mix", F.struct(F.col("_size").alias("size"), "_plan.source_size", "_plan.target",
                                        (taken * F.col("_size")).alias("taken"),
                                        F.coalesce(F.slice("_shards", F.lit(1), taken), F.array().cast("array<int>")).alias("shards")))
            .select(*[c for c in docs.columns if c != "mix"], "mix"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    found = mixed(saved(docs, "mix-sizes"), F.col("size"))
    return found.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.shards")
