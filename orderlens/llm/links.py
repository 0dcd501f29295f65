"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import stored


#: Spots of a hash by which groups are counted at first.
SPOTS = 1 << 16


def in_pairs(keyed: DataFrame, by: list[str], member: str, most: int) -> DataFrame:
    """``keyed`` with columns block and pair, so that no group of ``by`` and pair is large.

    A group with more than ``most`` rows is cut into blocks of about that size,
    by a hash of ``member``. Each block then meets every other one, and itself,
    in a group of its own, so all pairs of rows still meet. A pair is named
    after its blocks; it has the same one twice where a block meets itself.
    """
    # Groups are first counted by a few bits of a hash, which every task adds up
    # before the shuffle. Only those in a well-filled spot can be large.
    spotted = keyed.withColumn("spot", F.pmod(F.xxhash64(*by), F.lit(SPOTS)))
    full = stored(spotted.groupBy("spot").agg(F.count("*").alias("n")).where(F.col("n") > most).select("spot"), "full-spots")
    large, found = None, 0
    if not full.isEmpty():
        large = stored(spotted.join(F.broadcast(full), "spot", "left_semi").groupBy(*by).agg(F.count("*").alias("n")).where(
            F.col("n") > most).select(*by, F.ceil(F.col("n") / most).alias("blocks")), "large-groups")
        found = large.count()
    if not found:
        return keyed.withColumns({"block": F.lit(0).cast("bigint"), "pair": F.lit("0 0")})
    if found <= 1_000_000:  # a few dozen MB
        large = F.broadcast(large)
    block = F.coalesce(F.pmod(F.xxhash64(member), F.col("blocks")), F.lit(0))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("blocks", F.lit(1)) - 1))
    dealt = keyed.join(large, by, "left").withColumn("block", block).withColumn("other", others)
    pair = F.concat_ws(" ", F.least("block", "other"), F.greatest("block", "other"))
    return dealt.withColumn("pair", pair).drop("blocks", "other")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns node, component.

    ``links`` has columns a and b; direction, repeats and loops don't matter.
    Each pass points every neighbour of a node to the smallest one among them
    (first only larger neighbours, then only smaller ones), which keeps the
    components and shortens all paths by about half, until each is a star.
    The number of passes grows with the logarithm of the longest path, and
    sums are partially aggregated, so a node with very many links is no burden.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        before = _signature(edges)
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = stored(small.select("a", F.col("m").alias("b"))
                       .unionAll(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                       .distinct(), "links")
        if _signature(edges) == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())
