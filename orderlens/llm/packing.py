"""Pack documents into fixed-length training sequences with a controlled source mixture.

Deficit round-robin: every source is a queue, and every sequence takes tokens
from each queue in proportion to its weight. What rounding denies a queue in
one sequence is carried as a deficit and served in a later one, so after any
number of sequences each queue has had its share to within one token.

The tokens that queue s has had after r sequences are a closed form of r, so
no task needs another's result: a task that knows where its documents start
in their queues can tell the place of every token. The only shared state is
one total for each queue and task. Deficits therefore carry over from task to
task as well.

Small sources wait in one common queue. Documents stand there by how far into
their own source they are, so each of these sources is spread evenly as well.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.texts import portions, stored, whole_texts
from orderlens.llm.tokens import encoder
from orderlens.operators.running import running_totals

#: Shares are kept in units of 2**-16 token a sequence.
_UNIT = 16
#: Sources below this share of all characters wait in one common queue, so
#: that there are at most 256 queues besides it, however many sources exist.
OWN_QUEUE_SHARE = 1 / 256
_COMMON = 0

PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, ids binary")


@dataclass(frozen=True)
class Phase:
    """A stretch of sequences that share one mixture.

    ``served`` holds what each queue gave before it; ``low`` and ``high`` the
    queue's borders within a sequence, in units.
    """

    first: int
    count: int
    served: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _shares(weights: np.ndarray, window: int) -> np.ndarray:
    """Tokens a sequence for each positive weight, a little over one at least.

    Below one token the closed form could take back a token it has served.
    """
    least, share = 1.001, weights / weights.sum() * window
    few = (share < least) & (weights > 0)
    while few.any() and not few[weights > 0].all():
        large = (weights > 0) & ~few
        share = np.where(few, least, np.where(large, weights, 0) / weights[large].sum() * (window - least * few.sum()))
        if not (more := large & (share < least)).any():
            break
        few |= more
    return share


def plan(totals: np.ndarray, weights: np.ndarray, window: int):
    """Phases that serve queues of ``totals`` tokens by ``weights``, and the rest.

    A phase lasts until a queue runs dry; the others then share its part. The
    last tokens of each queue, fewer than a sequence, follow one after another.
    Returns the phases, what each queue has left, and where that begins.
    """
    left = totals.astype(np.int64)
    active, phases, first = left > 0, [], 0
    while active.any():
        share = np.cumsum(_shares(np.where(active, weights, 0.0), window))
        cuts = np.r_[0, np.round(share / share[-1] * (window << _UNIT))].astype(np.int64)
        low, high = cuts[:-1], cuts[1:]
        lasts = np.where(active, ((left - 1) << _UNIT) // np.maximum(high - low, 1), np.iinfo(np.int64).max)
        count = int(lasts.min())
        if count > 0:
            phases.append(Phase(first, count, totals - left, low, high))
            left = left - (((count * high) >> _UNIT) - ((count * low) >> _UNIT))
            first += count
        active = active & (lasts > lasts.min())
    return phases, left, first * window


def _places(queue: int, start: int, n: int, phases, left, tail: int, totals, window: int):
    """Where ``n`` tokens from ``start`` on of a queue go: lengths, sequences, offsets."""
    lengths, sequences, offsets = [], [], []
    end = start + n
    for p in phases:
        low, high, served = int(p.low[queue]), int(p.high[queue]), int(p.served[queue])
        given = ((p.count * high) >> _UNIT) - ((p.count * low) >> _UNIT)
        a, b = max(start - served, 0), min(end - served, given)
        if a >= b:
            continue
        guess = [(y << _UNIT) // (high - low) for y in (a, b - 1)]
        r = np.arange(max(guess[0] - 2, 0), min(guess[1] + 3, p.count))
        lower = (r * low) >> _UNIT
        upper = ((r + 1) * low) >> _UNIT
        begin = ((r * high) >> _UNIT) - lower
        finish = (((r + 1) * high) >> _UNIT) - upper
        x, y = np.maximum(begin, a), np.minimum(finish, b)
        some = x < y
        lengths.append((y - x)[some])
        sequences.append((r + p.first)[some])
        offsets.append((upper - lower + x - begin)[some])
    a = max(start, int(totals[queue] - left[queue]))
    if a < end:
        place = tail + int(left[:queue].sum()) + a - int(totals[queue] - left[queue])
        cuts = np.r_[place, np.arange((place // window + 1) * window, place + end - a, window), place + end - a]
        lengths.append(np.diff(cuts))
        sequences.append(cuts[:-1] // window)
        offsets.append(cuts[:-1] % window)
    return lengths, sequences, offsets


def _queues(documents: DataFrame, weights: dict[str, float] | None) -> dict[str, int]:
    if weights is not None:
        return {source: i for i, source in enumerate(sorted(weights), 1)}
    sizes = stored(documents.groupBy("source").agg(F.sum(F.length("text")).alias("size")), "packing-sources")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    large = sizes.where((F.col("size") >= total * OWN_QUEUE_SHARE) & F.col("source").isNotNull())
    return {row.source: i for i, row in enumerate(large.orderBy("source").collect(), 1)}


def _tokenised(documents: DataFrame, queues: dict[str, int], tokenizer: str, end_id: int) -> DataFrame:
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        with encoder(tokenizer) as codec:
            yield from placed(batches, codec)

    def placed(batches, codec):
        part, seen, own = TaskContext.get().partitionId(), [0] * (len(queues) + 1), Counter()
        for batch in portions(batches):
            sources = batch["source"].to_pylist()
            queue = [queues.get(s, _COMMON) for s in sources]
            ids = [x + end for x in codec.encode(batch["text"].to_pylist())]
            before, before_own = [], []
            for q, s, x in zip(queue, sources, ids):
                before.append(seen[q])
                seen[q] += len(x) // 4
                before_own.append(own[s])
                own[s] += len(x) // 4
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["source"], pa.array(queue, pa.int32()), pa.array([part] * len(ids), pa.int32()),
                pa.array(before, pa.int64()), pa.array(before_own, pa.int64()),
                pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "source", "queue", "part", "before", "before_own", "n_tokens", "ids"])

    return whole_texts(documents, "source").mapInArrow(
        run, "doc_id bigint, source string, queue int, part int, before bigint, before_own bigint, "
             "n_tokens bigint, ids binary")


def _spread(common: DataFrame) -> DataFrame:
    """Where each document of the common queue begins (part, before, begin), with its sources spread evenly.

    A document stands at the share of its source's tokens that come before
    it. Each source is shifted by a part of a document of its own, or all
    would begin at once.
    """
    parts = common.groupBy(F.col("source").alias("of"), F.col("part").alias("in_part")).agg(F.sum("n_tokens").alias("n"))
    source = Window.partitionBy("of")
    earlier = source.orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("of", "in_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"),
                         F.sum("n").over(source).alias("total"))
    shift = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    placed = common.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part"))).select(
        "part", "before", "n_tokens",
        ((F.col("first") + F.col("before_own") + shift * F.col("n_tokens")) / F.col("total")).alias("at"))
    return running_totals(placed, F.struct("at", "part", "before"), {"n_tokens": "end"}).select(
        "part", "before", (F.col("end") - F.col("n_tokens")).alias("begin"))


def pack(documents: DataFrame, tokenizer: str, *, window: int = 1024, end_id: int = 0,
         weights: dict[str, float] | None = None) -> DataFrame:
    """Deal the tokens of all documents out to sequences of ``window`` tokens.

    ``documents`` has doc_id, text and source; other columns are ignored. Every
    document is its ids followed by ``end_id``; a null or empty text is
    ``end_id`` alone, and repeated rows are packed as often as they occur.
    ``weights`` gives the target share of each source; sources that it doesn't
    name, and null ones, share a common queue with the least weight given.
    Without it each source has its share of all tokens, so that the mixture
    holds from the first sequence to the last. Sources too small for a queue
    of their own keep their share to within whole documents.

    Returns a row for each piece: its place in the document (start, length,
    doc_tokens) and in the sequences (sequence_id, offset), and its ids as
    little-endian unsigned 32-bit integers. Only the last sequence can be
    short. ``sequences`` puts the pieces of each together.
    """
    queues = _queues(documents, weights)
    tokens = stored(_tokenised(documents, queues, tokenizer, end_id), "packing-tokens")
    parts = stored(tokens.groupBy("queue", "part").agg(F.sum("n_tokens").alias("n")), "packing-parts")
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = stored(parts.select("queue", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin")),
                    "packing-begins")
    totals = np.zeros(len(queues) + 1, np.int64)
    for row in parts.groupBy("queue").agg(F.sum("n").alias("n")).collect():  # one row for each queue
        totals[row.queue] = row.n
    share = totals.astype(float)
    if weights:
        share = np.array([min(weights.values()), *(weights[s] for s in sorted(weights))], float)
    phases, left, tail = plan(totals, share, window)

    def run(batches):
        for batch in batches:
            docs, starts, lengths, sequences, offsets, sizes = [], [], [], [], [], []
            rows = zip(*(batch[c].to_pylist() for c in ("queue", "start", "n_tokens")))
            for i, (queue, start, n) in enumerate(rows):
                a, b, c = (np.concatenate(x) for x in
                           _places(queue, start, n, phases, left, tail, totals, window))
                docs.append(np.full(len(a), i))
                starts.append(np.cumsum(a) - a)
                sizes.append(np.full(len(a), n))
                lengths.append(a)
                sequences.append(b)
                offsets.append(c)
            if not docs:
                continue
            # Pieces lie in the order of the ids, so the column of ids needs new borders only.
            length = np.concatenate(lengths)
            borders = pa.py_buffer(np.r_[0, np.cumsum(length) * 4].astype("<i8"))
            ids = pa.Array.from_buffers(pa.large_binary(), len(length),
                                        [None, borders, pa.py_buffer(b"".join(batch["ids"].to_pylist()))])
            columns = [pa.array(np.concatenate(x), pa.int64()) for x in (starts, lengths, sizes, sequences, offsets)]
            whole = pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(np.concatenate(docs))), *columns, ids],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            for k in range(0, len(length), 50_000):
                part = whole.slice(k, 50_000)
                yield part.set_column(6, "ids", part["ids"].cast(pa.binary()))

    columns = ["doc_id", "queue", (F.col("begin") + F.col("before")).alias("start"), "n_tokens", "ids"]
    placed = tokens.where(F.col("queue") != _COMMON).join(begins, ["queue", "part"]).select(*columns)
    if totals[_COMMON]:
        common = tokens.where(F.col("queue") == _COMMON)
        columns[2] = F.col("begin").alias("start")
        placed = placed.unionAll(common.join(_spread(common.drop("ids")), ["part", "before"]).select(*columns))
    return placed.mapInArrow(run, PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """One row for each sequence: its doc_ids and ids in order, unpadded.

    A sequence has at most ``window`` tokens, so no group is large.
    """
    ordered = F.sort_array(F.collect_list(F.struct("offset", "doc_id", F.hex("ids").alias("ids"))))
    return pieces.groupBy("sequence_id").agg(ordered.alias("p")).select(
        "sequence_id", F.col("p.doc_id").alias("doc_ids"),
        F.unhex(F.array_join("p.ids", "")).alias("ids"))
