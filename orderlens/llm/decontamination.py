"""Find benchmark questions in documents, also with other numbers, names or units.

Texts are brought into template form: numbers, names and units become typed
placeholders. Windows of a template are hash-joined with those of all
benchmark items. An item counts as found where a document holds most of its
windows in one place and the values behind the placeholders correspond: the
same value in the item is the same value in the document throughout. Clauses
built alike match one another crosswise, so each window counts on one
alignment only.
"""

from __future__ import annotations

import re
import struct

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.texts import Memo, portions, stored, whole_texts

UNITS = frozenset("mm cm m km in ft yd mi mg g kg lb oz ml cl l s sec min h hr hrs hour hours day days "
                  "week weeks month months year years usd eur gbp dollars euros cents percent kmh mph "
                  "metres meters kilometres kilometers miles litres liters grams kilograms pounds".split())
#: Windows with fewer plain words than this keep their values, or any list of numbers would match any other.
PLAIN = 3
#: Bits of the filter that documents are tested against before the join: 2 MB, however large the benchmark.
FILTER_BITS = 24

_PARTS = re.compile(r"[^\W_]+")
_NUMBER, _NAME, _UNIT, _WORD = range(4)
_PACKED = struct.Struct("<QQB")
_ROW = np.dtype([("template", "<u8"), ("value", "<u8"), ("kind", "u1")])


def _parts(chunk: str) -> bytes:
    """The words of a chunk without white space, as rows of _ROW."""
    rows = []
    for part in _PARTS.findall(chunk):
        low = part.lower()
        if low in UNITS:
            kind = _UNIT
        elif not part.isalpha():
            kind = _NUMBER
        else:
            kind = _NAME if part[0].isupper() and not part.isupper() else _WORD
        value = xxhash.xxh64_intdigest(low)
        rows.append(_PACKED.pack(value if kind == _WORD else kind + 1, value, kind))
    return b"".join(rows)


_known = Memo(_parts)


def template(text: str) -> np.ndarray:
    """The words of a text; every capitalised one is a name."""
    return np.frombuffer(b"".join(map(_known.__getitem__, text.split())), _ROW)


def windows(word: np.ndarray, template: np.ndarray, value: np.ndarray, words: int) -> np.ndarray:
    """A hash for each window of a template; ``word`` marks its plain words."""
    n = max(len(word) - words + 1, 0)
    plain = np.r_[0, np.cumsum(word)]
    few = np.flatnonzero(plain[words:words + n] - plain[:n] < min(PLAIN, words))
    out = np.zeros(n, np.uint64)
    for i in range(words):
        part = template[i:i + n].copy()
        part[few] = value[few + i]
        out ^= part
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _both(rows: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of all windows, with names and, where that differs, without.

    A capital at the start of a sentence may belong to a name or to any word,
    and a copy may have lost its capitals.
    """
    kind, template, value = (np.ascontiguousarray(rows[c]) for c in ("kind", "template", "value"))
    word, name = kind == _WORD, kind == _NAME
    named = windows(word, template, value, words)
    if not name.any():
        return named, np.arange(len(named))
    plain = windows(word | name, np.where(name, value, template), value, words)
    other = np.flatnonzero(named != plain)
    return np.r_[named, plain[other]], np.r_[np.arange(len(named)), other]


_WINDOWS = "id bigint, window bigint, place int, words int, values binary, slots binary"


def _windows(texts: DataFrame, words: int, widths: list[int] | None = None, bits: np.ndarray | None = None) -> DataFrame:
    """Windows of each of ``widths`` words that the filter ``bits`` lets pass, with the values in them.

    Without ``widths`` a text has windows of ``words`` words, or a single one if it is shorter.
    ``slots`` are the values behind placeholders, and 0 for plain words.
    """
    def run(batches):
        try:
            yield from cut(batches)
        finally:
            _known.clear()

    def cut(batches):
        for batch in portions(batches):
            ids, found, places, sizes, values, slots = [], [], [], [], [], []
            for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                rows = template(text)
                for width in widths if widths is not None else [min(words, len(rows))] if len(rows) else []:
                    hashes, at = _both(rows, width)
                    if bits is not None:
                        low = hashes & np.uint64((1 << FILTER_BITS) - 1)
                        some = np.flatnonzero(bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1)
                        hashes, at = hashes[some], at[some]
                    if len(at):
                        ids += [key] * len(at)
                        found.append(hashes.view(np.int64))
                        places.append(at)
                        sizes += [width] * len(at)
                        value = np.ascontiguousarray(rows["value"])
                        slot = np.where(rows["kind"] == _WORD, 0, value)
                        values += [value[i:i + width].tobytes() for i in at.tolist()]
                        slots += [slot[i:i + width].tobytes() for i in at.tolist()]
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(np.concatenate(found)),
                     pa.array(np.concatenate(places).astype(np.int32)), pa.array(sizes, pa.int32()),
                     pa.array(values, pa.binary()), pa.array(slots, pa.binary())],
                    ["id", "window", "place", "words", "values", "slots"])

    return texts.mapInArrow(run, _WINDOWS)


def _filter(items: DataFrame) -> np.ndarray:
    """A bit for the low bits of each window's hash. The driver gets 2 ** 18 numbers at most."""
    low = F.col("window").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    words = items.groupBy(F.shiftright(low, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(window & 63 as int))")).alias("bits")).collect()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in words:
        out[row["at"]] = row["bits"]
    return out.view(np.uint8)


def _consistent(pairs: DataFrame) -> DataFrame:
    """The share of windows in which no value contradicts what the match says elsewhere.

    In one place of a document each value of the item has to stand for one
    value there, and the other way round.
    """
    def agree(own: str, other: str) -> DataFrame:
        best = pairs.groupBy("doc_id", "item_id", "near", own, other).agg(F.count("*").alias("n"))
        return best.groupBy("doc_id", "item_id", "near", own).agg(F.max("n").alias("most"), F.sum("n").alias("n")).groupBy(
            "doc_id", "item_id", "near").agg((F.sum("most") / F.sum("n")).alias(f"agree_{own}"))

    return agree("item_value", "doc_value").join(agree("doc_value", "item_value"), ["doc_id", "item_id", "near"])


def _aligned(hits: DataFrame) -> DataFrame:
    """``hits`` without those that cross a better alignment.

    Hits with the same shift between document and item lie on one alignment.
    The one with most hits, then with most equal values, comes first; it takes
    its places in the document and in the item from all others.
    """
    place = ["doc_id", "item_id", "near"]
    line = Window.partitionBy(*place, "shift")
    rank = F.struct(F.count("*").over(line).alias("hits"),
                    F.sum((F.col("values") == F.col("item_values")).cast("int")).over(line).alias("equal"), "shift")
    ranked = hits.withColumn("shift", F.col("item_place") - F.col("place")).withColumn("rank", rank)
    return ranked.withColumn("here", F.max("rank").over(Window.partitionBy(*place, "place"))).withColumn(
        "there", F.max("rank").over(Window.partitionBy(*place, "item_place"))).where(
        "rank = here and rank = there").drop("shift", "rank", "here", "there")


def find_leaks(documents: DataFrame, benchmark: DataFrame, *, words: int = 5, least: float = 0.8) -> DataFrame:
    """Benchmark items (item_id, text) that documents hold.

    A row for each document and item of which at least ``least`` of the
    ``words``-word template windows stand in order near one another in the
    document, with at least that share of values consistent: doc_id, item_id,
    similarity, consistency, and exact (no value differs). Null and empty
    texts match nothing. Rows that share a doc_id count as one document, and
    those without one are left out. Items with the same text are found alike, and items
    of fewer words wherever all their words stand in a row.
    """
    items = stored(_windows(benchmark.where("item_id is not null").select(
        F.col("item_id").cast("bigint").alias("id"), F.coalesce("text", F.lit("")).alias("text")), words)
        .select(F.col("id").alias("item_id"), "window", F.col("place").alias("item_place"), "words",
                F.col("values").alias("item_values"), F.col("slots").alias("item_slots")), "benchmark-windows")
    sizes = items.groupBy("item_id").agg(F.max("item_place").alias("last"))
    texts = whole_texts(documents).where("doc_id is not null").select(F.col("doc_id").alias("id"), "text")
    widths = [row.words for row in items.select("words").distinct().collect()]  # ``words`` numbers at most
    found = _windows(texts, words, widths, _filter(items)).drop("slots").withColumnsRenamed({"id": "doc_id"})
    # Windows of one item in one document are near if they imply about the same start of the item.
    pairs = found.join(items, ["window", "words"]).groupBy("doc_id", "item_id", "place", "item_place").agg(
        *(F.any_value(c).alias(c) for c in ("values", "item_values", "item_slots")))  # with and without names
    hits = stored(pairs.join(sizes, "item_id").withColumn(
        "near", F.floor((F.col("place") - F.col("item_place") + F.col("last")) / (F.col("last") + 1))), "benchmark-hits")
    both = hits.unionAll(hits.withColumn("near", F.col("near") + 1))  # a match may cross a border
    group, share = ["doc_id", "item_id", "near"], F.count_distinct("item_place") / (F.max("last") + 1)
    enough = both.groupBy(*group).agg(share.alias("similarity")).where(F.col("similarity") >= least)
    aligned = stored(_aligned(both.join(enough.select(*group), group)), "benchmark-matches")
    enough = aligned.groupBy(*group).agg(share.alias("similarity")).where(F.col("similarity") >= least)
    width = 16  # hex digits of a value
    slots = aligned.join(enough, group).select(
        *group, F.hex("values").alias("v"), F.hex("item_values").alias("w"), F.hex("item_slots").alias("s"),
        F.explode(F.expr(f"sequence(1, length(hex(values)), {width})")).alias("at")).where(
        F.substring("s", F.col("at"), F.lit(width)) != "0" * width).select(
        *group, F.substring("v", F.col("at"), F.lit(width)).alias("doc_value"),
        F.substring("w", F.col("at"), F.lit(width)).alias("item_value"))
    exact = slots.groupBy("doc_id", "item_id", "near").agg(F.every(F.expr("doc_value = item_value")).alias("exact"))
    judged = enough.join(_consistent(slots), ["doc_id", "item_id", "near"], "left").join(
        exact, ["doc_id", "item_id", "near"], "left").withColumn(
        "consistency", F.coalesce(F.least("agree_item_value", "agree_doc_value"), F.lit(1.0))).where(
        F.col("consistency") >= least)
    return judged.groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"), F.max("consistency").alias("consistency"),
        F.bool_or(F.coalesce("exact", F.lit(True))).alias("exact"))


def without_leaks(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    leaks = stored(find_leaks(documents, benchmark, **options).select("doc_id").distinct(), "leaks")
    return documents.join(leaks, "doc_id", "left_anti")
