"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. Within its part of the dataset, leaves have ranks, and a
node of the tree is labelled with the interval of ranks that it covers. Nodes
are built level by level, ``WIDTH`` children each. Going down again, each level
is joined to the next higher one, in buckets that hold one parent's range, and
a node belongs to the parent whose interval contains its own. What the
parent's interval holds besides is its siblings, which make up the proof. The
tops of all parts are the leaves of one last tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import stored
from orderlens.operators.running import running_totals

WIDTH = 8


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values one after another, each with its length in bytes; ``-`` stands for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings in its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _digests(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _bucket(level: int) -> Column:
    """Which of its part's parents a node of ``level`` belongs to."""
    return F.floor(F.col("first") / WIDTH ** (level + 1))


def _grown(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of each level, from the leaves up, and the top of each part.

    A node that is its part's only one in a level is the top and has no parent.
    """
    highest = leaves.agg(F.max("first")).first()[0] or 0
    levels, tops = [leaves], None
    while True:
        level = len(levels) - 1
        above = stored(levels[-1].groupBy("part", _bucket(level).alias("bucket")).agg(
            F.sort_array(F.collect_list(F.struct("first", "last", "digest"))).alias("members")), "manifest-nodes")
        alone = (F.col("bucket") == 0) & (F.size("members") == 1)
        found = above.where(alone).select("part", F.col("members")[0]["digest"].alias("top"), F.lit(level).alias("level"))
        tops = found if tops is None else tops.unionAll(found)
        if WIDTH**level > highest:
            return levels, tops
        levels.append(above.where(~alone).select(
            "part", F.col("members")[0]["first"].alias("first"), F.element_at("members", -1)["last"].alias("last"),
            F.sha2(_digests(F.col("members")), 256).alias("digest"), "members"))


def _proven(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the top of their part, the root and their proof; ``tops`` has the proof from there on."""
    found = None
    for level in reversed(range(len(levels))):
        # A top covers its part from rank 0 on, so a single row of each part is looked up.
        nodes = levels[level]
        first = nodes.where("first = 0").join(tops.where(F.col("level") == level).drop("level"), "part")
        if found is not None:
            parents = found.select("part", F.col("first").alias("from"), F.col("last").alias("to"), F.col("members").alias("family"), "top", "root",
                                   "proof", _bucket(level).alias("bucket"))
            inside = nodes.withColumn("bucket", _bucket(level)).join(parents, ["part", "bucket"]).where(
                (F.col("from") <= F.col("first")) & (F.col("last") <= F.col("to")))
            # Siblings are what the parent's interval holds before and after the node's own.
            step = F.struct(_digests(F.filter("family", lambda m: m["last"] <= F.col("first"))).alias("before"),
                            _digests(F.filter("family", lambda m: m["first"] >= F.col("last"))).alias("after"))
            inside = inside.withColumn("proof", F.concat(F.array(step), "proof")).drop("from", "to", "bucket", "family")
            first = first.unionByName(inside)
        found = first
    return found


def _ranked(leaves: DataFrame, order: Column) -> DataFrame:
    ranked = running_totals(leaves.withColumn("one", F.lit(1)), order, {"one": "last"}, by=["part"])
    return ranked.drop("one").withColumn("first", F.col("last") - 1)


def manifest(rows: DataFrame, columns: list[str], *, key: str = "doc_id", part: str = "lang",
             keep: list[str] | None = None) -> DataFrame:
    """A leaf for each row, with the root of the whole dataset and the proof that leads there.

    A leaf is the digest of the row's ``columns``. Leaves with the same
    ``part`` stand in the order of ``key``, and parts in the order of their
    bytes, null first in both. Rows with equal keys are leaves of their own, in
    the order of their digests. While a part has several nodes, each run of
    WIDTH becomes one: the digest of theirs, one after another. The last run
    may be shorter. What remains of each part is its subroot, and the subroots
    come to the root in the same way. An empty table has no leaves and no root.

    Returns ``key`` and the columns in ``keep``, leaf, subroot, root and proof:
    for each level up to the root the siblings' digests before and after.
    """
    kept = list(dict.fromkeys([key, *(keep or [])]))
    # A mark before each name puts null first and makes it joinable.
    name = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("-"))
    leaves = rows.select(F.struct(*kept).alias("row"), name.alias("part"), leaf_digest(*columns).alias("digest"))
    levels, tops = _grown(_ranked(leaves, F.struct(F.col("row")[key], "digest")))
    subroots = tops.select(F.lit("").alias("part"), F.col("part").alias("name"), F.col("top").alias("digest"), "level")
    upper, root = _grown(_ranked(subroots, F.col("name")))
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    proven = _proven(upper, root.withColumns({"root": F.col("top"), "proof": no_steps}))
    found = _proven(levels, proven.select(F.col("name").alias("part"), F.col("digest").alias("top"), "level", "root", "proof"))
    return found.select("row.*", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", "proof")
