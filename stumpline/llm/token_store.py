"""Token ids in Arrow stream files of equal-length sequences, read in place by memory mapping.

A table becomes one long run of tokens in key order, cut into sequences of equal length. Each
file holds the sequences of one key range in record batches of equal size:

- ``tokens``: fixed-size list of ids, in 16 bits where the vocabulary allows
- ``mask``: fixed-size list of booleans, false for the padding after a file's last token
- ``doc_ids``, ``doc_ends``: keys of the documents that end in the sequence, and where they end

Equal sizes let a reader compute where any sequence lies, so it takes one without copying or
parsing others. Files go to a folder that all executors share. A task writes under a name of
its own and reports it, so files of lost or repeated attempts are never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpline.llm.encoding import encoder, tokenizer_path
from stumpline.llm.tables import cut, read_documents, text_of
from stumpline.llm.words import text_slices
from stumpline.session import run_folder

#: Sequences in a record batch.
BATCH_SEQUENCES = 64
FILES = "part LONG, path STRING, n_tokens LONG, n_sequences LONG, n_documents LONG"


def store_schema(length: int, vocabulary: int) -> pa.Schema:
    token = pa.uint16() if vocabulary <= 2**16 else pa.uint32()
    return pa.schema({"tokens": pa.list_(token, length), "mask": pa.list_(pa.bool_(), length),
                      "doc_ids": pa.list_(pa.int64()), "doc_ends": pa.list_(pa.int32())})


class SequenceWriter:
    """Writes documents' ids to one stream file, keeping at most a record batch of them."""

    def __init__(self, path: str, length: int, vocabulary: int):
        system, place = fs.FileSystem.from_uri(path)
        system.create_dir(place.rpartition("/")[0])
        self.schema, self.length = store_schema(length, vocabulary), length
        self.dtype = self.schema.field("tokens").type.value_type.to_pandas_dtype()
        self.file = system.open_output_stream(place)
        self.stream = pa.ipc.new_stream(self.file, self.schema)
        self.ids, self.held, self.ends = [], 0, []
        self.n_tokens = self.n_sequences = self.n_documents = 0

    def add(self, key: int, ids: np.ndarray) -> None:
        self.ids.append(ids.astype(self.dtype))
        self.held += len(ids)
        self.ends.append((key, self.held))
        self.n_tokens += len(ids)
        self.n_documents += 1
        if self.held >= self.length * BATCH_SEQUENCES:
            self._write(self.held // (self.length * BATCH_SEQUENCES) * BATCH_SEQUENCES)

    def _write(self, sequences: int) -> None:
        """Write this many sequences, padding the last one."""
        ids, size = np.concatenate(self.ids), sequences * self.length
        mask = np.arange(size) < len(ids)
        full = np.pad(ids[:size], (0, max(0, size - len(ids))))
        done = [x for x in self.ends if x[1] <= size]
        # An end lies in the sequence of the document's last token.
        at = np.array([e for _, e in done], np.int64)
        bounds = np.searchsorted((at - 1) // self.length, np.arange(sequences + 1)).astype(np.int32)
        keys = pa.ListArray.from_arrays(bounds, pa.array([k for k, _ in done], pa.int64()))
        ends = pa.ListArray.from_arrays(bounds, pa.array((at - 1) % self.length + 1, pa.int32()))
        whole = pa.record_batch([pa.FixedSizeListArray.from_arrays(full, self.length),
                                 pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length), keys, ends],
                                schema=self.schema)
        for first in range(0, sequences, BATCH_SEQUENCES):
            self.stream.write_batch(whole.slice(first, BATCH_SEQUENCES))
        self.ids, self.held = [ids[size:]], max(0, len(ids) - size)
        self.ends = [(k, e - size) for k, e in self.ends[len(done):]]
        self.n_sequences += sequences

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // self.length))
        self.stream.close()
        self.file.close()


class SequenceReader:
    """The sequences of one stream file; ``reader[i]`` gives ids and mask as views of the file."""

    def __init__(self, path: str):
        system, place = fs.FileSystem.from_uri(path)
        source = pa.memory_map(place) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(place)
        self.batches = list(pa.ipc.open_stream(source))

    def __len__(self) -> int:
        return sum(b.num_rows for b in self.batches)

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.Array]:
        batch = self.batches[i // BATCH_SEQUENCES]
        tokens, mask = (batch.column(k)[i % BATCH_SEQUENCES].values for k in ("tokens", "mask"))
        return tokens.to_numpy(), mask

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        """Keys and ids of all documents, in order."""
        open_: list[np.ndarray] = []
        for batch in self.batches:
            tokens = batch.column("tokens").flatten().to_numpy()
            length, at = batch.schema.field("tokens").type.list_size, 0
            keys = batch.column("doc_ids").to_pylist()
            for row, ends in enumerate(batch.column("doc_ends").to_pylist()):
                for key, end in zip(keys[row], ends):
                    yield key, np.concatenate([*open_, tokens[at:row * length + end]])
                    open_, at = [], row * length + end
            open_.append(tokens[at:])


def write_sequences(df: DataFrame, path: str, vocabulary: str, end_id: int, length: int = 2048,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts in key order into stream files under ``path``; one row for each file.

    ``end_id`` follows every document. Null text is empty, null keys come first and read back as
    null, rows with equal keys keep any order. An empty table gives no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, name = encoder(vocabulary), None, f"{path}/{uuid.uuid4().hex}.arrows"
        for batch in batches:
            for part in text_slices(batch, "text"):
                writer = writer or SequenceWriter(name, length, encode.tokenizer.get_vocab_size())
                for k, ids in zip(part.column("key").to_pylist(), encode.encode(part.column("text").to_pylist())):
                    writer.add(k, np.append(np.frombuffer(ids, "<u4"), end_id))
        if writer:
            writer.close()
            row = {"part": TaskContext.get().partitionId(), "path": name, "n_tokens": writer.n_tokens,
                   "n_sequences": writer.n_sequences, "n_documents": writer.n_documents}
            yield pa.RecordBatch.from_pylist([row])

    ordered = (df.select(F.col(key).cast("long").alias("key"), text_of(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))
    return cut(ordered.mapInArrow(write, FILES))


def read_documents_back(files: DataFrame) -> DataFrame:
    """Each stored document's ``doc_id``, ``start`` among all tokens, ``n_tokens`` and ``ids_crc32``."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                rows = []
                for key, ids in SequenceReader(path).documents():
                    rows.append((key, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows)],
                                      names=["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = files.sparkSession.sparkContext.defaultParallelism * 4
    return (files.select("path", "start").repartition(tasks, "path")
            .mapInArrow(read, "doc_id LONG, start LONG, n_tokens LONG, ids_crc32 LONG"))


def run_token_store(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as byte-level token ids, then list them from the written files."""
    vocabulary = tokenizer_path("byte_bpe_50k.json", tokenizers)
    files = write_sequences(read_documents(spark, folder), run_folder(spark, "tokens"), vocabulary, end_id=2)
    return read_documents_back(files)
