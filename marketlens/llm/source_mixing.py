"""Mix sources to target weights with a low-discrepancy schedule of token blocks.

Each source's documents are shuffled by a hash of their id and laid end to end; the resulting
token line is cut into blocks of equal length. A schedule of slots is drawn from the golden-ratio
sequence: slot i takes the point frac(i * phi) and the source whose share of the line from 0 to 1
holds it, so any stretch of the schedule is close to the target weights. The r-th slot of a source
takes its r-th block, starting over when the source is used up. A document is taken as often as
the blocks that cover it.

Running totals are taken inside buckets of the hash (or of the slot number) and offset by the
totals of earlier buckets, so a source holding most of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import WORD, attach, read_table, stored, text_key

BLOCK_TOKENS = 256  # longest block
MIN_BLOCKS = 128  # a small source gets shorter blocks, so that rounding stays under 1 %
MAX_PASSES = 3  # times a source may be repeated
_SPACED_WORD = r"[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+"  # as written in a SQL string
_PHI = 0.6180339887498949  # golden ratio less 1
_GRID = 4096  # cells of the line from 0 to 1, to find a point's source by an equality join
_SLOTS_A_BUCKET = 1 << 14


def _earlier(df: DataFrame, group: str, bucket: str, value: Column, name: str) -> DataFrame:
    """Per (group, bucket), the total of ``value`` over the group's earlier buckets."""
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(group, bucket).agg(F.sum(value).alias("_total"))
    return totals.select(group, bucket, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias(name))


def source_targets(sizes: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Per source, the tokens that the mix should take.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order, null last, weigh
    1, 2, 3, 1, 2, 3, ... and share the sum of all sizes. A target stops at ``max_passes`` times
    its source's size and the others share the excess by weight. The level at which the rest
    fill up is found over the sources sorted by how soon they reach their limit; these windows
    hold one row per source.
    """
    weight = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(3)) + 1
    full = F.lit(max_passes) * F.col("source_size")
    rows = sizes.select("source", "source_size", weight.alias("weight"), full.alias("full"))
    order = Window.orderBy(F.col("full") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0))
    level = left / F.sum("weight").over(rest)
    # The first source that doesn't reach its limit sets the level of all after it.
    levelled = rows.withColumn("level", F.when(F.col("full") >= level * F.col("weight"), level))
    common = F.first("level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levelled.select(
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("source_no"),
        "source",
        "source_size",
        F.least(F.col("full").cast("double"), common * F.col("weight")).alias("target"),
    )


def _with_blocks(targets: DataFrame) -> DataFrame:
    """Block length, blocks and scheduled slots of each source that has tokens."""
    size, target = F.col("source_size"), F.col("target")
    return (
        targets.where(size > 0)
        .withColumn("block", F.greatest(F.lit(1), F.least(F.lit(BLOCK_TOKENS), F.expr(f"source_size div {MIN_BLOCKS}"))))
        .withColumn("blocks", F.expr("(source_size + block - 1) div block"))
        .withColumn("passes", F.floor(target / size))
        .withColumn("slots", F.col("passes") * F.col("blocks") + F.round((target - F.col("passes") * size) / F.col("block")).cast("long"))
    )


def schedule(spark: SparkSession, plan: DataFrame) -> DataFrame:
    """The mix in order: ``slot``, ``source_no``, and the ``block_no`` to read.

    ``plan`` is the stored table of :func:`_with_blocks`. Points are drawn for twice the slots
    needed, and a source that has its slots takes no more.
    """
    total = plan.agg(F.sum("slots")).first()[0] or 0
    through = F.sum("slots").over(Window.orderBy("source_no"))
    shares = plan.select("source_no", "slots", "blocks", (through / total).alias("to"), ((through - F.col("slots")) / total).alias("from")) if total else plan.selectExpr("source_no", "slots", "blocks", "0D to", "0D from").limit(0)
    cells = shares.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("from") * _GRID), F.least(F.floor(F.col("to") * _GRID), F.lit(_GRID - 1))))
    )
    # The high and low parts of the slot number are multiplied apart to keep the fraction exact.
    low, high = F.col("slot") % (1 << 20), F.expr(f"slot div {1 << 20}")
    point = low * _PHI + high * ((_PHI * (1 << 20)) % 1)
    points = (
        spark.range(2 * total + 16)
        .withColumnRenamed("id", "slot")
        .withColumn("point", point - F.floor(point))
        .withColumn("cell", F.floor(F.col("point") * _GRID))
    )
    drawn = (
        points.join(cells, "cell")
        .where((F.col("point") >= F.col("from")) & (F.col("point") < F.col("to")))
        .select("slot", "source_no", "slots", "blocks", F.expr(f"slot div {_SLOTS_A_BUCKET}").alias("bucket"))
    )
    local = F.row_number().over(Window.partitionBy("source_no", "bucket").orderBy("slot")) - 1
    return (
        drawn.withColumn("local", local)
        .join(_earlier(drawn, "source_no", "bucket", F.lit(1), "before"), ["source_no", "bucket"])
        .withColumn("rank", F.col("before") + F.col("local"))
        .where(F.col("rank") < F.col("slots"))
        .select("slot", "source_no", (F.col("rank") % F.col("blocks")).alias("block_no"))
    )


def _laid_out(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The plan of each source, and the rows of ``docs`` with the token of its source at which each starts."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size"), text_key().alias("text_key")), "mix_sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes), "mix_targets")
    plan = stored(_with_blocks(targets), "mix_plan")

    named = targets.withColumnRenamed("source", "_source")
    order = F.xxhash64("doc_id", F.lit("mix"))
    placed = (
        sized.join(named, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("order", order)
        .withColumn("bucket", F.shiftright("order", 52))
    )
    until = Window.partitionBy("source_no", "bucket").orderBy("order", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        placed.withColumn("local", F.coalesce(F.sum("size").over(until), F.lit(0)))
        .join(_earlier(placed, "source_no", "bucket", F.col("size"), "before"), ["source_no", "bucket"])
        .withColumn("start", F.col("before") + F.col("local"))
        .join(plan.select("source_no", "block"), "source_no", "left")
    )
    return plan, ends


_BLOCKS_OF_DOCUMENT = "sequence(start div block, (start + size - 1) div block)"


def mix_sources(docs: DataFrame) -> DataFrame:
    """Per document, how many of its tokens the mix takes.

    Returns ``doc_id, text_key, source, size, source_size, target, taken``, one row per row of
    ``docs``. ``size`` counts the runs of other than ASCII white space; a null or empty text has
    size 0 and is never taken. A null source is a source of its own, after the others. Rows that
    repeat an id are separate rows of their source. No document is taken more than three times.
    """
    plan, ends = _laid_out(docs)
    times = schedule(docs.sparkSession, plan).groupBy("source_no", "block_no").agg(F.count(F.lit(1)).alias("times"))
    touched = F.when(F.col("size") > 0, F.expr(_BLOCKS_OF_DOCUMENT))
    pieces = ends.withColumn("block_no", F.explode_outer(touched))
    shared = F.least(F.col("start") + F.col("size"), (F.col("block_no") + 1) * F.col("block")) - F.greatest(
        F.col("start"), F.col("block_no") * F.col("block")
    )
    keys = ["doc_id", "text_key", "source", "size", "source_size", "target"]
    whole = pieces.join(times, ["source_no", "block_no"], "left").withColumn(
        "part", F.coalesce(shared * F.col("times"), F.lit(0))
    )
    # Documents without words share their start; the place in the bucket keeps their rows apart.
    counted = whole.where("size > 0").groupBy(*keys, "start").agg(F.sum("part").alias("taken")).select(*keys, "taken")
    return counted.unionByName(ends.where("size = 0").select(*keys, F.lit(0).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with ``taken``, the tokens to read from each in all."""
    taken = mix_sources(docs).groupBy("doc_id", "text_key").agg(F.max("taken").alias("taken"))
    return attach(docs, taken, ["taken"]).where("taken > 0")


def mixed_text(docs: DataFrame) -> DataFrame:
    """The mix itself: the text of every scheduled block, to be read by ``slot`` and then ``place``.

    Returns ``slot, place, doc_id, source, text``, one row for each stretch of a document in a slot;
    ``place`` is the token of the block at which the stretch starts. Words keep the white space before
    them, so the stretches of a document add up to its text but for white space at its end.
    """
    plan, ends = _laid_out(docs)
    texts = docs.select(F.col("doc_id").alias("_id"), text_key().alias("_key"), "text").dropDuplicates(["_id", "_key"])
    # The outer array holds all words of the text, which are found once and not again for each block.
    stretches = F.expr(
        f"""flatten(transform(array(regexp_extract_all(text, '{_SPACED_WORD}', 0)), words ->
            transform({_BLOCKS_OF_DOCUMENT}, b -> struct(
                b AS block_no,
                greatest(start - b * block, 0L) AS place,
                array_join(slice(words, int(greatest(b * block - start, 0L)) + 1,
                    int(least(start + size, (b + 1) * block) - greatest(start, b * block))), '') AS text))))"""
    )
    read = (
        ends.where("size > 0")
        .join(texts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
        .select("doc_id", "source", "source_no", F.explode(stretches).alias("stretch"))
        .select("doc_id", "source", "source_no", "stretch.*")
    )
    return schedule(docs.sparkSession, plan).join(read, ["source_no", "block_no"]).select("slot", "place", "doc_id", "source", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens taken from each document when all documents are mixed to the target weights."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("text_key")
