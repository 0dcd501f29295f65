"""Near-duplicate vectors by binary codes with correction factors.

Unit vectors are turned by random rotations and cut to their signs. The signs
serve twice. Runs of them are keys that near vectors are likely to share, so
an equality shuffle brings candidates together. Within a key, signs and a
stored correction factor give an unbiased estimate of each inner product with
a bound on its error, and only pairs that the bound can't rule out are
computed again from the vectors in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.links import components, in_pairs
from orderlens.llm.texts import stored

#: Signs in each key, and keys of each vector. Two vectors with cosine 0.98
#: agree in a sign with probability 0.936, in a key with 0.35, and in none of
#: the 28 with less than 1 in 100,000.
KEY_SIGNS, KEYS = 16, 28
#: Standard deviations of the estimate's error that the bound allows for.
CONFIDENCE = 5.0
#: Vectors under one key that a task compares at a time.
MOST = 4096
_SEED = 20


def rotations(size: int, n: int) -> np.ndarray:
    """``n`` random rotations of ``size`` dimensions side by side, the same in every task."""
    random = np.random.default_rng(_SEED)
    return np.hstack([np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(n)])


def possible(units: np.ndarray, signs: np.ndarray, rows: slice, least: float) -> np.ndarray:
    """Pairs of ``rows`` and all vectors whose inner product may reach ``least``.

    ``units`` are rotated unit vectors and ``signs`` their signs. A code's own
    product with its vector is the correction factor that makes estimates from
    the code unbiased; the smaller it is, the wider their error.
    """
    size = units.shape[1]
    code = signs[rows] / np.sqrt(size)
    factor = np.einsum("ij,ij->i", code, units[rows])[:, None]
    error = CONFIDENCE * np.sqrt(np.maximum(1 - factor**2, 0) / max(size - 1, 1)) / factor
    return code @ units.T / factor + error >= least


def _keyed(batches):
    turn = {}
    for batch in batches:
        vectors = batch["embedding"].to_pylist()
        for size in {len(v) for v in vectors}:
            at = np.array([i for i, v in enumerate(vectors) if len(v) == size])
            if size not in turn:
                turn[size] = rotations(size, -(-KEY_SIGNS * KEYS // size))[:, :KEY_SIGNS * KEYS]
            signs = np.array([vectors[i] for i in at]) @ turn[size] > 0
            keys = np.packbits(signs.reshape(-1, KEY_SIGNS), axis=1).reshape(len(at), KEYS, 2)
            keys = keys.astype(np.int64) @ np.array([256, 1])
            rows = batch.take(pa.array(np.repeat(at, KEYS)))
            flat = keys.ravel() | np.tile(np.arange(KEYS), len(at)) << 16 | size << 32
            yield pa.RecordBatch.from_arrays(
                [rows["label"], pa.array(flat), rows["vec_id"], rows["n"], rows["embedding"],
                 pa.array([k.tobytes() for k in np.repeat(keys.astype(np.uint16), KEYS, axis=0)], pa.binary())],
                ["label", "key", "vec_id", "n", "embedding", "keys"])


def _linked(vectors: np.ndarray, keys: np.ndarray, n: np.ndarray, blocks: np.ndarray, least: float, band: int):
    """Within one key: links of each vector that no earlier key has, and labels of what they connect.

    Where two blocks meet, only links between them count; others count where a block meets itself.
    """
    units = vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    turned = units @ rotations(vectors.shape[1], 1)
    signs = np.where(turned > 0, 1.0, -1.0)
    counts, group = np.zeros(len(n), np.int64), np.arange(len(n))
    apart = (blocks != blocks[0]).any()
    for start in range(0, len(n), 256):
        rows = slice(start, start + 256)
        maybe = possible(turned, signs, rows, least)
        np.fill_diagonal(maybe[:, start:], False)
        if apart:
            maybe &= blocks[rows][:, None] != blocks
        some = np.flatnonzero(maybe.any(axis=0))
        near = maybe[:, some] & (units[rows] @ units[some].T >= least)
        for i in np.flatnonzero(near.any(axis=1)):
            both = np.unique(np.r_[group[start + i], group[some[near[i]]]])
            if len(both) > 1:
                group[np.isin(group, both)] = both[0]
        for k in range(band):
            near &= keys[rows, k][:, None] != keys[some, k]
        counts[rows] += near @ n[some]
    return counts, group


def _links(batches, least: float):
    """Counts and links for each key and pair of blocks, from rows sorted by them."""
    held = None

    def changes(rows: pa.RecordBatch) -> np.ndarray:
        label, key = np.asarray(rows["label"]), np.asarray(rows["key"])
        pair = np.asarray(rows["pair"].to_pylist())
        return np.flatnonzero((label[1:] != label[:-1]) | (key[1:] != key[:-1]) | (pair[1:] != pair[:-1])) + 1

    def find(rows: pa.RecordBatch):
        key, blocks = np.asarray(rows["key"]), np.asarray(rows["block"])
        starts = np.r_[0, changes(rows)]
        ends = np.r_[starts[1:], len(key)]
        nodes, others, sums = [], [], []
        ids, n = np.asarray(rows["vec_id"]), np.asarray(rows["n"])
        for a, b in zip(starts, ends):
            if b - a < 2:
                continue
            size = int(key[a]) >> 32
            part = rows["embedding"].slice(a, b - a)
            vectors = part.flatten().to_numpy().astype(np.float64).reshape(-1, size)
            keys = np.frombuffer(b"".join(rows["keys"].slice(a, b - a).to_pylist()), np.uint16).reshape(-1, KEYS)
            counts, group = _linked(vectors, keys, n[a:b], blocks[a:b], least, int(key[a]) >> 16 & 0xFFFF)
            some = (counts > 0) | (group != np.arange(b - a))
            nodes.append(ids[a:b][some])
            others.append(ids[a:b][group[some]])
            sums.append(counts[some])
        empty = [np.zeros(0, np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x or empty)) for x in (nodes, others, sums)],
                                          ["a", "b", "n_links"])

    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        last = int(np.r_[0, changes(batch)][-1])
        if last:
            yield find(batch.slice(0, last))
        held = batch.slice(last)
    if held is not None:
        yield find(held)


def near_vectors(vectors: DataFrame, *, least: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is ``least`` or more.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. A
    vector links with nothing if its vec_id, label or embedding is null, if it
    has a null, infinite or undefined component, or if it is empty or zero.
    Neither do vectors of different length. Equal vectors are compared once
    and count as often as they occur.

    Returns for each row vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable) and kept (whether it is that one).
    """
    rows = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    good = rows.where(usable)
    copies = stored(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n")),
                    "vectors")
    keyed = copies.select("vec_id", "label", "n", "embedding").mapInArrow(
        _keyed, "label bigint, key bigint, vec_id bigint, n bigint, embedding array<double>, keys binary")
    dealt = in_pairs(keyed, ["label", "key"], "vec_id", MOST)
    links = stored(dealt.repartition("label", "key", "pair").sortWithinPartitions("label", "key", "pair").mapInArrow(
        lambda batches: _links(batches, least), "a bigint, b bigint, n_links bigint"), "vector-links")
    counts = links.groupBy("a").agg(F.sum("n_links").alias("others"))
    found = copies.join(counts, F.col("vec_id") == F.col("a"), "left").drop("a").join(
        components(links), F.col("vec_id") == F.col("node"), "left").select(
        "label", "embedding", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    linked = good.join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return linked.unionAll(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
