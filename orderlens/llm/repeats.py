"""Remove passages that an earlier document already holds.

Long repeats are found by recompression. In a few rounds, neighbouring words
are joined into symbols: first pairs of equal ones, then pairs whose left and
right symbol fall into complementary halves of the alphabet. A symbol's name
is a hash of what it stands for, so that all tasks agree on every name without
exchanging a dictionary. Only short symbols are joined, which keeps each
border a function of the few words around it. Equal passages hence hold equal
symbols, but for a margin at either end.

Every window of words then has an anchor, the symbol inside its margins with
the smallest name. Equal windows have the same anchor at the same place.
Anchors are shuffled with the hashes of their windows, and a window is a
repeat if a document with a smaller id has sent the same hash for the same
anchor and place.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import Memo, portions, stored, whole_texts

#: Longest symbol, in words, that a round still joins.
ROUNDS = (1, 2)
#: Words around a border on which it depends: each round looks at most at two
#: symbols on one side of it to join doubles and at one to join pairs.
MARGIN = sum(3 * longest for longest in ROUNDS)
#: An anchor is named after the words around it that every window with it holds:
#: MARGIN before its start and so many from there on.
NAMED = 12
#: Windows of one anchor that a task tells apart itself. Spark groups the others.
MOST = 500_000
#: Bytes of a window's hash, all of which are compared: very many windows may
#: share an anchor, and nothing else tells them apart.
HASH = 8

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HIGH = np.uint64(32)

_names: Memo = Memo(xxhash.xxh64_digest)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _HIGH)) * _MIX
    return x ^ (x >> _HIGH)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    up, down = np.full(n, _ODD), np.full(n, inverse)
    up[:1] = down[:1] = 1
    return np.cumprod(up), np.cumprod(down)


@dataclass
class _Hashes:
    """Hashes of any run of words in constant time."""

    sums: np.ndarray
    down: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray) -> _Hashes:
        up, down = _powers(len(words) + 1)
        return cls(np.r_[np.uint64(0), np.cumsum(words * up[:-1])], down)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.down[start])


def _joined(starts: np.ndarray, names: np.ndarray, first: np.ndarray, words: _Hashes, n: int):
    """Drop the borders before symbols that join their left neighbour (``first`` marks the left ones)."""
    keep = np.ones(len(starts), bool)
    keep[1:] = ~first[:-1]
    starts, changed = starts[keep], first[keep]
    names = names[keep]
    ends = np.r_[starts[1:], n]
    names[changed] = words.between(starts[changed], ends[changed])
    return starts, names


def symbols(hashes: np.ndarray, borders: np.ndarray, words: _Hashes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and names of the symbols of a batch; ``borders`` marks the first word of each document."""
    n = len(hashes)
    starts, names = np.arange(n), _mixed(hashes)
    for longest in ROUNDS:
        for doubles in (True, False):
            length = np.diff(np.r_[starts, n])
            short = length <= longest
            together = short[:-1] & short[1:] & ~borders[starts[1:]]
            if doubles:
                # A run of three or more stays apart, or its end could decide about its start.
                same = np.r_[together & (names[:-1] == names[1:]), False]
                first = same & ~np.r_[False, same[:-1]] & ~np.r_[same[1:], False]
            else:
                left = names & np.uint64(longest << 8) != 0  # another half of the alphabet each round
                first = np.r_[together & left[:-1] & ~left[1:], False]
            starts, names = _joined(starts, names, first, words, n)
    return starts, names


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchored(texts: list[bytes], window: int):
    """Blocks of windows that share an anchor.

    Returns for each block its document's position in ``texts``, its anchor's
    name, the distance from its first window to the anchor, that window's
    first word, and the windows' hashes, as a list of bytes.
    """
    parts = [b"".join(map(_names.__getitem__, t.split())) for t in texts]
    sizes = np.array([len(p) // 8 for p in parts], np.int64)
    hashes = np.frombuffer(b"".join(parts), np.uint64)
    n = len(hashes)
    if n < window:
        return [np.zeros(0, np.int64)] * 4 + [[]]
    begins = np.cumsum(sizes) - sizes
    borders = np.zeros(n, bool)
    borders[begins[sizes > 0]] = True
    words = _Hashes.of(hashes)
    starts, names = symbols(hashes, borders, words)

    # Name and place in one number: equal names fall to the leftmost place.
    places = np.full(n, np.iinfo(np.uint64).max)
    low = np.uint64((1 << max(n.bit_length(), 26)) - 1)
    places[starts] = (names & ~low) | starts.astype(np.uint64)
    # From MARGIN words after a window's start to MARGIN and one symbol before its end.
    width = window - 2 * MARGIN - max(ROUNDS) * 2 + 1
    first = np.arange(n - window + 1)
    anchor = (_smallest(places[MARGIN:], width)[:len(first)] & low).astype(np.int64)

    doc = np.repeat(np.arange(len(texts)), sizes)
    inside = doc[:n - window + 1] == doc[window - 1:]
    first, anchor = first[inside], anchor[inside]
    if not len(first):
        return [np.zeros(0, np.int64)] * 4 + [[]]
    data = words.between(first, first + window).tobytes()
    owner = doc[first]
    blocks = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])])
    cuts = (np.r_[blocks, len(first)] * HASH).tolist()
    at = anchor[blocks]
    return [owner[blocks], words.between(at - MARGIN, at + NAMED).view(np.int64), at - first[blocks],
            first[blocks] - begins[owner[blocks]], [data[a:b] for a, b in zip(cuts, cuts[1:])]]


_BLOCKS = "anchor bigint, doc_id bigint, sum bigint, known boolean, distance int, first bigint, hashes binary"


def _blocks(batches, window: int):
    """Blocks to compare. Of equal ones in a batch only the smallest document's go on;
    the others are known to be repeats."""
    try:
        yield from _cut(batches, window)
    finally:
        _names.clear()


def _cut(batches, window: int):
    for batch in batches:
        for part in portions([batch.sort_by("doc_id")]):
            owner, anchor, distance, first, hashes = anchored(part["text"].cast(pa.binary()).to_pylist(), window)
            if not len(owner):
                continue
            ids = np.asarray(part["doc_id"])[owner]
            seen: dict = {}
            keys = zip(anchor.tolist(), distance.tolist(), hashes)
            known = np.fromiter((seen.setdefault(k, i) < i for k, i in zip(keys, ids.tolist())), bool, len(ids))
            # Known repeats need no partner, so any key does; the document's spreads them.
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(known, ids, anchor)), pa.array(ids), pa.array(np.asarray(part["sum"])[owner]), pa.array(known),
                 pa.array(distance.astype(np.int32)), pa.array(first),
                 pa.array([b"" if k else h for k, h in zip(known.tolist(), hashes)], pa.binary()),
                 pa.array([len(h) // HASH for h in hashes], pa.int32())],
                ["anchor", "doc_id", "sum", "known", "distance", "first", "hashes", "n"])


_RUNS = "doc_id bigint, sum bigint, first bigint, n bigint, hash bigint, distance int"


def _repeated(batches, most: int):
    """Runs of repeated windows, from blocks sorted by anchor and doc_id.

    Once an anchor has ``most`` different windows, each place of any further one
    is returned by itself, undecided, with the window's hash and distance.
    """
    current, owners = None, {}
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, known = batch["anchor"].to_numpy(), np.asarray(batch["known"])
        # Only anchors that occur again need a look; the batch's ends may go on outside.
        again = np.r_[False, anchor[1:] == anchor[:-1]] | np.r_[anchor[1:] == anchor[:-1], False]
        again[[0, -1]] = True
        rows = batch.filter(pa.array(again & ~known))
        found = []
        for key, doc, total, distance, first, hashes in zip(*(rows[c].to_pylist() for c in (
                "anchor", "doc_id", "sum", "distance", "first", "hashes"))):
            if key != current:
                current, owners = key, {}
            run = 0
            for i in range(len(hashes) // HASH):
                window = (distance - i, hashes[i * HASH:(i + 1) * HASH])
                owner = owners.get(window)
                if owner is None and len(owners) < most:
                    owner = owners[window] = doc
                if owner is None:
                    found.append((doc, total, first + i, 1, int.from_bytes(window[1], "little", signed=True), window[0]))
                if owner is not None and owner < doc:
                    run += 1
                elif run:
                    found.append((doc, total, first + i - run, run, None, None))
                    run = 0
            if run:
                found.append((doc, total, first + len(hashes) // HASH - run, run, None, None))
        columns = list(zip(*found)) or [()] * 6
        whole = batch.filter(pa.array(known)).select(["doc_id", "sum", "first", "n"])
        for part in ([*columns[:4], columns[4], columns[5]], [*whole.columns, [None] * whole.num_rows, [None] * whole.num_rows]):
            yield pa.RecordBatch.from_arrays(
                [c.cast(t) if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(part, [pa.int64()] * 5 + [pa.int32()])],
                ["doc_id", "sum", "first", "n", "hash", "distance"])


def repeated_windows(documents: DataFrame, window: int = 50) -> DataFrame:
    """Runs of ``n`` consecutive windows from word ``first`` on that start in a document with a smaller id.

    ``sum`` is a checksum of the text, which tells rows with one doc_id apart.
    """
    texts = whole_texts(documents).where("doc_id is not null").withColumn("sum", F.crc32("text"))
    blocks = texts.mapInArrow(lambda batches: _blocks(batches, window), f"{_BLOCKS}, n int")
    most = MOST
    runs = stored(blocks.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(
        lambda batches: _repeated(batches, most), _RUNS), "repeated-windows")
    sure, open_ones = runs.where("hash is null"), runs.where("hash is not null")
    if not open_ones.isEmpty():
        least = open_ones.groupBy("hash", "distance").agg(F.min("doc_id").alias("owner"))
        sure = sure.unionByName(open_ones.join(least, ["hash", "distance"]).where("owner < doc_id").select(runs.columns))
    return sure.select("doc_id", "sum", "first", "n")


def without_repeats(documents: DataFrame, *, window: int = 50) -> DataFrame:
    """Each document without the words that a repeated window of ``window`` words covers.

    Words are runs of characters other than ASCII white space, kept as they
    are; a null text has none. Windows are judged on the given texts, not on
    what is left of them. Rows with equal doc_id count as one document, so they
    are no repeats of one another. A text without a doc_id is left whole.

    Returns doc_id, n_words, n_removed and text, the other words joined by spaces.
    """
    runs = repeated_windows(documents, window).groupBy("doc_id", "sum").agg(
        F.collect_list(F.struct("first", "n")).alias("runs"))  # at most one run for each word of a document

    def run(batches):
        for batch in portions(batches):
            totals, gone, kept = [], [], []
            for text, found in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["runs"].to_pylist()):
                words = text.split()
                if found:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, [r["first"] for r in found], 1)
                    np.add.at(change, [r["first"] + r["n"] + window - 1 for r in found], -1)
                    left = [w for w, c in zip(words, np.cumsum(change).tolist()) if not c]
                else:
                    left = words
                totals.append(len(words))
                gone.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(totals, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return whole_texts(documents).withColumn("sum", F.crc32("text")).join(runs, ["doc_id", "sum"], "left").select("doc_id", "text", "runs").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_removed bigint, text string")

