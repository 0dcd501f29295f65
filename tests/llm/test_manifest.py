import hashlib

from pyspark.sql import functions as F

from orderlens.llm import manifest

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def proven(table, **options):
    found = manifest.manifest(table, COLUMNS, **options)
    return found.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()


def test_roots_equal_a_tree_built_by_hand(spark):
    # Parts of one leaf, of one full run, of one leaf more than that, and of three levels.
    sizes = {"é": 1, "b": 8, None: 9, "a": 75, "": 2}
    rows = [(i, part, "s" if i % 3 else None, f"text {i}" if i % 5 else "") for part, n in sizes.items() for i in range(n)]
    rows = [(1000 - k, *r[1:]) for k, r in enumerate(rows)]
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, source string, text string").withColumns(
        {"root": F.lit("old"), "first": F.lit(1), "part": F.lit("x")})
    parts = {}
    for key, part, source, text in sorted(rows):
        parts.setdefault(part, []).append(leaf(key, source, text))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    root = top([top(parts[p]) for p in order])
    found = proven(table.repartition(7))
    assert {r.doc_id: (r.leaf, r.subroot) for r in found} == {
        key: (leaf(key, source, text), top(parts[part])) for key, part, source, text in rows}
    assert {r.root for r in found} == {r.folded for r in found} == {root}
    steps = {r.doc_id: r.proof for r in found}
    assert len(steps[1000]) == 1  # the lone leaf has only the other subroots beside it


def test_a_changed_leaf_misses_the_root(spark):
    table = spark.createDataFrame([(i, "en", None, "A" * i) for i in range(20)],
                                  "doc_id bigint, lang string, source string, text string")
    received = table.withColumn("received", manifest.leaf_digest("doc_id", "source", F.regexp_replace("text", "^AAA$", "AAa")))
    found = manifest.manifest(received, COLUMNS, keep=["received"]).where(
        manifest.fold(F.col("received"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in found.collect()] == [3]


def test_repeated_rows_null_keys_and_tiny_tables(spark):
    shape = "doc_id bigint, lang string, source string, text string"
    rows = [(1, "en", "a", "x"), (1, "en", "a", "x"), (1, "en", "b", "y"), (None, None, None, None)]
    found = proven(spark.createDataFrame(rows, shape))
    same = sorted([leaf(1, "a", "x")] * 2 + [leaf(1, "b", "y")])
    assert len(found) == 4 and {r.root for r in found} == {r.folded for r in found} == {
        digest(leaf(None, None, None), digest(*same))}
    one = proven(spark.createDataFrame(rows[:1], shape))
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in one] == [(leaf(1, "a", "x"),) * 3 + ([],)]
    assert proven(spark.createDataFrame([], shape)) == []
