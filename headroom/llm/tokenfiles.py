"""Token ids in Arrow files of equal-length sequences.

Every file is an Arrow IPC file whose record batches hold two fixed-size lists
per row, the ids of one sequence and a mask of the filled places. A reader maps
the file into memory and reaches sequence ``i`` by arithmetic alone, without
copying. Documents run on from sequence to sequence in ascending id order; only
the last sequence of a file is padded.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from headroom.llm import tokens
from headroom.llm import words as w
from headroom.llm.storage import Scratch, shared_folder

BATCH_SEQUENCES = 256


def file_schema(sequence_length: int, id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("ids", pa.list_(id_type, sequence_length)), ("mask", pa.list_(pa.bool_(), sequence_length))])


def open_file(path: str, write: bool = False):
    """Open a path or URI; a local file is mapped into memory for reading."""
    fs, inner = pa.fs.FileSystem.from_uri(path) if ":" in path else (pa.fs.LocalFileSystem(), path)
    if write:
        fs.create_dir(inner.rpartition("/")[0])
        return fs.open_output_stream(inner)
    return pa.memory_map(inner) if isinstance(fs, pa.fs.LocalFileSystem) else fs.open_input_file(inner)


class TokenFile:
    """Reads sequences and ranges of ids from one file."""

    def __init__(self, path: str):
        self.reader = pa.ipc.open_file(open_file(path))
        self.length = self.reader.schema.field("ids").type.list_size
        self._open: tuple[int, pa.RecordBatch] | None = None

    def _values(self, batch: int, column: str) -> pa.Array:
        if self._open is None or self._open[0] != batch:
            self._open = batch, self.reader.get_batch(batch)
        return self._open[1].column(column).flatten()

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``i``; the ids are a view of the file."""
        batch, row = divmod(i, BATCH_SEQUENCES)
        place = slice(row * self.length, (row + 1) * self.length)
        return (self._values(batch, "ids").to_numpy()[place],
                self._values(batch, "mask").to_numpy(zero_copy_only=False)[place])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from place ``start`` to ``stop`` of the file."""
        size = BATCH_SEQUENCES * self.length
        parts = [self._values(b, "ids").to_numpy()[max(0, start - b * size): stop - b * size]
                 for b in range(start // size, -(-stop // size))]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None, end_id: int = 1,
                      sequence_length: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole documents and write them in ascending id order, with ``end_id`` after each.

    ``folder`` must be reachable from all executors; the default is a new folder
    in the session's shared one. Returns the index: doc_id, file_no, file,
    file_start (place in the file) and n_tokens. A null text counts as empty;
    null ids come first; repeated rows are written as often as they occur; an
    empty table writes no file.
    """
    folder = folder or f"{shared_folder(docs.sparkSession)}/token-files-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = tokens.encoder(tokenizer), TaskContext.get()
        small = encoder.tokenizer.get_vocab_size() <= 1 << 16
        kind = np.uint16 if small and end_id < 1 << 16 else np.uint32
        schema = file_schema(sequence_length, pa.from_numpy_dtype(kind))
        # A repeated attempt writes a file of its own; the index names the one whose attempt succeeded.
        path = f"{folder}/part-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        out, rest, written = None, np.zeros(0, kind), 0

        def add(ids: np.ndarray, filled: int) -> None:
            mask = np.arange(len(ids)) < filled
            out.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(ids), sequence_length),
                pa.FixedSizeListArray.from_arrays(pa.array(mask), sequence_length)], schema=schema))

        block = BATCH_SEQUENCES * sequence_length
        for batch in w.slices(batches, "text", tokens.SLICE_BYTES):
            if out is None:
                sink = open_file(path, write=True)
                out = pa.ipc.new_file(sink, schema)
            ids, rows = encoder.encode(batch.column("text"))
            ids = np.insert(ids, rows[1:], end_id).astype(kind)
            rows = rows + np.arange(len(rows))
            n = len(rows) - 1
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "file_no": np.full(n, task.partitionId(), np.int32),
                "file": pa.array([path]).take(pa.array(np.zeros(n, np.int32))),
                "file_start": written + rows[:-1], "n_tokens": np.diff(rows)})
            written += len(ids)
            rest = np.concatenate([rest, ids])
            whole = len(rest) // block * block
            for at in range(0, whole, block):
                add(rest[at: at + block], block)
            rest = rest[whole:]
        if out is not None:
            if len(rest):
                add(np.pad(rest, (0, -len(rest) % sequence_length)), len(rest))
            out.close()
            sink.close()

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    schema = f"doc_id {kind}, file_no int, file string, file_start long, n_tokens long"
    return Scratch(docs.sparkSession).store(ordered.mapInArrow(write, schema))


def read_token_files(index: DataFrame) -> DataFrame:
    """Read every document of an index back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = (index.groupBy("file_no").agg(F.sum("n_tokens").alias("size"))
             .select("file_no", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")))

    def read(rows: pd.DataFrame) -> pd.DataFrame:
        file = TokenFile(rows["file"].iloc[0])
        ends = rows["file_start"] + rows["n_tokens"]
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "start": rows["before"] + rows["file_start"], "n_tokens": rows["n_tokens"],
            "ids_crc32": [zlib.crc32(file.ids(a, b).astype("<u4")) for a, b in zip(rows["file_start"], ends)]})

    kind = index.schema["doc_id"].dataType.simpleString()
    return (index.join(F.broadcast(files), "file_no").groupBy("file")  # a group is one file's documents
            .applyInPandas(read, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long"))
