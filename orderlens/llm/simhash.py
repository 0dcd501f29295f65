"""Near-duplicate documents by SimHash fingerprints and one-wildcard segments.

Two fingerprints that differ in at most k bits, cut into enough segments, have
a segment that differs in at most one bit. Each fingerprint is therefore
indexed under every segment with each of its bits left out in turn; two that
are near share one of these keys, and an equality join finds them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.links import components, in_pairs
from orderlens.llm.texts import portions, run_starts, stored, whole_texts

SEED = 42
#: Fingerprints under one key that a task compares at a time.
MOST = 200_000


def fingerprint(text: bytes, words: int) -> int:
    """SimHash over the XXH64 of all ``words``-word shingles, repeats included.

    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    borders = np.r_[-1, np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined)]
    n = max(len(parts) - words + 1, 1)
    starts = (borders[:n] + 1).tolist()
    ends = borders[-n:].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends)])
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):
        rows = np.frombuffer(hashes, np.uint8, min(n - k, 1 << 16) * 8, k * 8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(documents: DataFrame, words: int) -> DataFrame:
    """doc_id and its fingerprint as a signed 64-bit number."""
    def run(batches):
        for batch in portions(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "fingerprint"])

    return whole_texts(documents).mapInArrow(run, "doc_id bigint, fingerprint bigint")


def segments(bits: int) -> list[range]:
    """The fewest segments of 64 bits of which one has at most one of ``bits`` differences."""
    n = bits // 2 + 1
    cuts = [round(64 * i / n) for i in range(n + 1)]
    return [range(a, b) for a, b in zip(cuts, cuts[1:])]


def _keys(bits: int):
    """An array of the 64 keys of column ``fingerprint``: which bit is left out, and the segment's others."""
    keys = []
    for part in segments(bits):
        for bit in part:
            mask = sum(1 << b for b in part if b != bit)
            mask -= (mask >> 63) << 64  # as a signed number
            keys.append(F.xxhash64(F.lit(bit), F.col("fingerprint").bitwiseAND(F.lit(mask))))
    return F.array(*keys)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of signed numbers it would count the absolute value's bits


def _grow(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a key that are near, but no more than needed.

    Each fingerprint found is compared only with those not yet reached, so a
    dense group costs little more than one comparison for each member.
    """
    rest, links = prints, []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            x = queue.pop()
            near = _distance(rest, x) <= bits
            if near.any():
                found = rest[near]
                links += [(int(x), int(y)) for y in found]
                queue += list(found)
                rest = rest[~near]
    return links


def _links(batches, bits: int):
    """Links among rows sorted by key; the last key of a batch may go on in the next."""
    held_key, held = np.zeros(0, np.int64), np.zeros(0, np.int64)  # a key and its pair of blocks in one hash

    def find(keys, prints):
        starts = run_starts(keys)
        ends = np.r_[starts[1:], len(keys)]
        sizes = ends - starts
        two = starts[sizes == 2]
        near = two[_distance(prints[two], prints[two + 1]) <= bits]
        links = [np.stack([prints[near], prints[near + 1]], axis=1)]
        for a, b in zip(starts[sizes > 2].tolist(), ends[sizes > 2].tolist()):
            if found := _grow(prints[a:b], bits):
                links.append(np.array(found, np.int64))
        links = np.concatenate(links)
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    for batch in batches:
        keys = np.r_[held_key, batch["key"].to_numpy()]
        prints = np.r_[held, batch["fingerprint"].to_numpy()]
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield find(keys[:last], prints[:last])
        held_key, held = keys[last:], prints[last:]
    if len(held):
        yield find(held_key, held)


def near_duplicates(documents: DataFrame, *, words: int = 4, bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``bits`` bits, directly or over others.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id of the group. Documents without words have fingerprint zero and are
    linked like any other. Copies share one fingerprint and are compared once.
    Every row is returned, also repeated ones; a null doc_id is never the
    smallest.
    """
    prints = stored(fingerprints(documents, words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    keyed = in_pairs(distinct.select("fingerprint", F.explode(_keys(bits)).alias("key")), ["key"], "fingerprint", MOST)
    keyed = keyed.select("fingerprint", F.when(F.col("pair") == "0 0", F.col("key")).otherwise(
        F.xxhash64("key", "pair")).alias("key"))
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda batches: _links(batches, bits), "a bigint, b bigint")
    groups = components(links)
    grouped = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with one row of each group, one with its smallest doc_id.

    Of rows that share that doc_id any one stays. Rows without a doc_id stay.
    """
    found = stored(near_duplicates(documents, **options).where("doc_id is not null").groupBy("doc_id").agg(
        F.count("*").alias("n"), F.min("component_id").alias("component_id")).where(
        "doc_id <> component_id or n > 1"), "copies")
    kept = documents.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(
        *documents.columns)
    repeated = found.where("n > 1 and doc_id = component_id").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*documents.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(*documents.columns).unionAll(once)
