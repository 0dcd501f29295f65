"""Token ids in Arrow files of equal-length sequences.

Each file holds record batches of two fixed-size lists, the ids and a mask
that is false on padding. A batch has a fixed number of sequences, so the
place of any sequence follows from its number, and a memory-mapped reader
gets it without a copy. A second Arrow file lists the file's documents.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.texts import portions, stored, whole_texts
from orderlens.llm.tokens import encoder

BATCH = 512  # sequences in each record batch, but for a file's last

DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _schema(kind: pa.DataType, length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


class _Writer:
    """Fills one sequence file batch by batch, so that memory holds one batch only."""

    def __init__(self, sink, kind: np.dtype, length: int):
        self.kind, self.length = kind, length
        self.schema = _schema(pa.from_numpy_dtype(kind), length)
        self.file = ipc.new_file(sink, self.schema)
        self.waiting, self.n_waiting, self.n_sequences = [], 0, 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.kind))
        self.n_waiting += len(ids)
        size = BATCH * self.length
        if self.n_waiting >= size:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // size * size
            for start in range(0, whole, size):
                self._write(ids[start:start + size], size)
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray, n: int) -> None:
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, np.arange(len(ids)) < n)]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema))
        self.n_sequences += len(ids) // self.length

    def close(self) -> None:
        if self.n_waiting:
            n = self.n_waiting
            self._write(np.concatenate([*self.waiting, np.zeros(-n % self.length, self.kind)]), n)
        self.file.close()


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, *, length: int = 1024,
                      end_id: int = 2) -> DataFrame:
    """Encode all documents in ascending doc_id order and write them to ``folder``.

    ``folder`` is a path or URI that every executor can write to. A document is
    its ids and ``end_id``; a null or empty text is ``end_id`` alone, and rows
    with the same doc_id follow one another. Each task writes its own pair of
    files, under a name that no other attempt uses.

    Returns the list of finished files, in order: part, path, documents_path,
    n_documents, n_tokens, n_sequences, and start, the tokens in earlier files.
    Files that it doesn't name come from attempts that failed.
    """
    def run(batches):
        with encoder(tokenizer) as codec:
            yield from written(batches, codec)

    def written(batches, codec):
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        writer, docs, sizes = None, [], []
        for batch in portions(batches):
            if not batch.num_rows:
                continue
            if writer is None:
                store, root = _filesystem(folder)
                store.create_dir(root, recursive=True)
                path = f"{root}/part-{part:06d}-{name}"
                sink = store.open_output_stream(f"{path}.arrow")
                writer = _Writer(sink, np.dtype("<u2" if codec.n_ids <= 1 << 16 else "<u4"), length)
            docs.append(batch["doc_id"])
            for ids in codec.encode(batch["text"].to_pylist()):
                writer.add(np.r_[np.frombuffer(ids, "<u4"), np.uint32(end_id)])
                sizes.append(len(ids) // 4 + 1)
        if writer is None:
            return
        writer.close()
        sink.close()
        n = np.array(sizes, np.int64)
        table = pa.table([pa.chunked_array(docs), np.cumsum(n) - n, n], schema=DOCUMENTS)
        with store.open_output_stream(f"{path}-documents.arrow") as out, ipc.new_file(out, DOCUMENTS) as file:
            file.write_table(table)
        base = f"{folder.rstrip('/')}/part-{part:06d}-{name}"
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "path": [f"{base}.arrow"],
            "documents_path": [f"{base}-documents.arrow"], "n_documents": [len(n)],
            "n_tokens": [int(n.sum())], "n_sequences": [writer.n_sequences]})

    ordered = whole_texts(documents).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(run, "part int, path string, documents_path string, n_documents bigint, "
                                           "n_tokens bigint, n_sequences bigint"), "token-files")
    # One row for each file, so a single task can add them up.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


class SequenceFile:
    """Random access to the sequences of one file, without copies where it is mapped."""

    def __init__(self, path: str):
        store, name = _filesystem(path)
        self.source = pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)
        self.file = ipc.open_file(self.source)
        self.length = self.file.schema.field("ids").type.list_size
        self.last = -1, np.zeros(0)

    def batch(self, k: int) -> np.ndarray:
        """The ids of record batch ``k``, one after another."""
        return self.file.get_batch(k)["ids"].flatten().to_numpy()

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of sequence ``i``."""
        row = self.file.get_batch(i // BATCH).slice(i % BATCH, 1)
        return row["ids"].flatten().to_numpy(), row["mask"].flatten()

    def tokens(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from the file's token ``start`` on.

        The last batch read is kept, so that reading in order fetches each one once.
        """
        size = BATCH * self.length
        parts = []
        for k in range(start // size, -(-(start + n) // size)):
            if self.last[0] != k:
                self.last = k, self.batch(k)
            parts.append(self.last[1][max(start - k * size, 0):start + n - k * size])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents in files that ``write_token_files`` lists.

    One row each: doc_id, start (tokens of all documents before it), n_tokens
    and its ids as little-endian unsigned 32-bit integers.
    """
    def run(batches):
        for batch in batches:
            for path, index, start in zip(*(batch[c].to_pylist() for c in ("path", "documents_path", "start"))):
                store, name = _filesystem(index)
                with store.open_input_file(name) as source:
                    docs = ipc.open_file(source).read_all()
                sequences = SequenceFile(path)
                for k in range(0, docs.num_rows, 1000):
                    some = docs.slice(k, 1000).combine_chunks()
                    ids = [sequences.tokens(a, n).astype("<u4").tobytes()
                           for a, n in zip(some["start"].to_pylist(), some["n_tokens"].to_pylist())]
                    yield pa.RecordBatch.from_arrays(
                        [some["doc_id"].combine_chunks(), pa.array(np.array(some["start"]) + start),
                         some["n_tokens"].combine_chunks(), pa.array(ids, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    # A task for each file: the list is so short that Spark would otherwise give all of it to one.
    return files.select("path", "documents_path", "start").repartition(max(files.count(), 1)).mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
