"""Token ids in Arrow files of equal-length sequences.

The ids of all documents, in the order of their ids, are cut into sequences of
one length.  A file holds them as fixed-size lists, so a training process maps it
into memory and takes any sequence and its mask by number without copying.  Each
file starts with a new document; only its last sequence is filled up.

Columns: `ids`, of 16 bits where the vocabulary allows it; two masks of one bit a
token, `mask` for tokens that are not filling and `first` for those that start a
document; and `doc_ids`, the documents that begin in the sequence.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulpath.llm.storage import written
from haulpath.llm.tokenizing import loaded
from haulpath.llm.workers import in_parts
from haulpath.sources.stored import new_table_root

LENGTH = 2048

#: Sequences in one record batch of a file.
BATCH = 256


def _record_batches(documents: Iterator[tuple[int, bytes]], id_type: str, length: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Documents one after another, as batches of `rows` whole sequences."""
    ids, starts, doc_ids = bytearray(), [], []
    step = rows * length

    def cut(tokens: int) -> pa.RecordBatch:
        """The first `tokens` tokens, filled up to whole sequences."""
        rows = -(-tokens // length)
        begun = np.searchsorted(starts, tokens)
        values, mask, first = (np.zeros(rows * length, kind) for kind in (id_type, bool, bool))
        values[:tokens] = np.frombuffer(ids, "<u4", tokens)
        mask[:tokens], first[starts[:begun]] = True, True
        ends = np.searchsorted(starts[:begun], np.arange(rows + 1) * length).astype(np.int32)
        batch = pa.RecordBatch.from_arrays(
            [
                *(pa.FixedSizeListArray.from_arrays(pa.array(flat), length) for flat in (values, mask, first)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(doc_ids[:begun], pa.int64())),
            ],
            ["ids", "mask", "first", "doc_ids"],
        )
        del doc_ids[:begun], ids[: 4 * tokens]
        starts[:] = [start - tokens for start in starts[begun:]]
        return batch

    for doc_id, packed in documents:
        starts.append(len(ids) // 4)
        doc_ids.append(doc_id)
        ids += packed
        while len(ids) >= 4 * step:
            yield cut(step)
    if ids:
        yield cut(len(ids) // 4)


def write(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = LENGTH, batch_rows: int = BATCH) -> DataFrame:
    """Write the ids of all documents, each followed by `end_id`, and list the files.

    Reads `doc_id` (a whole number) and `text`; a null text counts as empty, and
    repeated rows are written each time.  The files lie in the cluster's shared
    folder under names of their own, so those of a lost task are never listed.
    Gives `part` (the order of the files), `path`, `sequences` and `tokens`."""
    with open(tokenizer_file, encoding="utf-8") as source:
        text = source.read()
    definition = docs.sparkSession.sparkContext.broadcast(text)
    id_type = "uint16" if max(Tokenizer.from_str(text).get_vocab_size(), end_id + 1) <= 2**16 else "uint32"
    root, end = new_table_root(docs.sparkSession, "token-files"), struct.pack("<I", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = loaded(definition.value)
        documents = (
            (doc_id, chunks.packed(text) + end)
            for batch in in_parts(batches)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        )
        made = _record_batches(documents, id_type, length, batch_rows)
        first = next(made, None)
        if first is None:
            return
        part, sequences, tokens = TaskContext.get().partitionId(), 0, 0
        path = f"{root}/{part:06d}-{uuid.uuid4().hex}.arrow"
        system, name = fs.FileSystem.from_uri(path)
        system.create_dir(name.rsplit("/", 1)[0], recursive=True)
        with system.open_output_stream(name) as sink, pa.ipc.new_file(sink, first.schema) as writer:
            while first is not None:
                writer.write_batch(first)
                sequences += first.num_rows
                tokens += first.column(1).flatten().true_count
                first = next(made, None)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "sequences": [sequences], "tokens": [tokens]})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(ordered.mapInArrow(encode, "part long, path string, sequences long, tokens long"), "token-file-list")


def opened(path: str) -> pa.ipc.RecordBatchFileReader:
    """A file for random access: mapped into memory where it is local."""
    system, name = fs.FileSystem.from_uri(path)
    local = isinstance(system, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(name) if local else system.open_input_file(name))


def sequence(file: pa.ipc.RecordBatchFileReader, number: int) -> tuple[pa.Array, pa.BooleanArray]:
    """Ids and mask of one sequence of an open file, as views of the file's memory."""
    rows = file.get_batch(0).num_rows
    batch = file.get_batch(number // rows)
    return batch.column("ids")[number % rows].values, batch.column("mask")[number % rows].values


def _documents(file: pa.ipc.RecordBatchFileReader) -> Iterator[tuple[int, bytes]]:
    """Each document of a file with its ids; one may reach over several batches."""
    doc_id, parts = None, []
    for number in range(file.num_record_batches):
        batch = file.get_batch(number)
        ids = batch.column("ids").flatten().to_numpy()[: batch.column("mask").flatten().true_count].astype("<u4")
        starts = np.flatnonzero(batch.column("first").flatten().to_numpy(zero_copy_only=False))
        bounds = [*starts.tolist(), len(ids)]
        parts.append(ids[: bounds[0]].tobytes())
        for begun, start, stop in zip(batch.column("doc_ids").flatten().to_pylist(), bounds, bounds[1:]):
            if start or number:
                yield doc_id, b"".join(parts)
            doc_id, parts = begun, [ids[start:stop].tobytes()]
    yield doc_id, b"".join(parts)


def read(files: DataFrame) -> DataFrame:
    """The documents in `files`, a list as `write` gives it: `doc_id`, `start` (the
    ids of all documents before it) and `ids` (little-endian unsigned 32-bit)."""
    # One row per file, so one task can sum them up.
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.select("path", F.coalesce(before, F.lit(0)).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns)):
                rows, held = [], 0
                for doc_id, ids in _documents(opened(path)):
                    rows.append((doc_id, start, ids))
                    start, held = start + len(ids) // 4, held + len(ids)
                    if held > 4 * BATCH * LENGTH:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)

    spread = listed.repartition(max(1, files.count()))
    return spread.mapInArrow(decode, "doc_id long, start long, ids binary")


def _batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    doc_id, start, ids = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])
