"""Token ids as flat binary files that readers can map into memory.

A folder holds, for each part, ``tokens-<part>.bin`` (unsigned integers, 16 bits
where the vocabulary allows it, else 32), ``offsets-<part>.bin`` (unsigned 64-bit
positions in the whole corpus, one before each document and one at the end) and
``ids-<part>.bin`` (signed 64-bit document ids), all little-endian.  The parts
follow one another in the order of the ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from whitespark.llm.common import read_documents
from whitespark.llm.tokens import default_tokenizer, encoder
from whitespark.session import fresh_work_dir

# Stands for a null document id.
NO_ID = -(1 << 63)
MANIFEST = "part long, n_docs long, n_tokens long, width int"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def _put(folder: str, files: dict[str, str]) -> None:
    """Move finished files to their names; another attempt of the task has written the same bytes."""
    store, root = _store(folder)
    for name, written in files.items():
        store.move(f"{root}/{written}", f"{root}/{name}")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write ``docs`` (doc_id, text) as token files into the new folder ``folder``.

    Each document is its ids followed by ``end_id``; null and empty texts are that
    id alone.  Documents stand in the order of ``doc_id``, a null id first; rows with
    equal ids stand side by side.  Returns the manifest: part, number of documents and
    of tokens, bytes of an id, and ``base``, the tokens of all parts before.
    """
    spark = docs.sparkSession
    store, root = _store(folder)
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        part, attempt, encode = context.partitionId(), context.taskAttemptId(), encoder(tokenizer)
        width = 2 if encode.largest_id < 1 << 16 > end_id else 4
        store, root = _store(folder)
        names = {f"{kind}-{part:06d}.bin": f".{kind}-{part:06d}-{attempt}" for kind in ("tokens", "lengths", "ids")}
        tokens, lengths, ids = (store.open_output_stream(f"{root}/{x}") for x in names.values())
        n_docs = n_tokens = 0
        with tokens, lengths, ids:
            for batch in batches:
                for at in range(0, len(batch), 512):
                    some = batch.slice(at, 512)
                    flat, counts = encode.encode(some.column(1))
                    flat = np.insert(flat.astype(f"<u{width}"), np.cumsum(counts), end_id)
                    tokens.write(flat.tobytes())
                    lengths.write((counts + 1).astype("<u8").tobytes())
                    ids.write(some.column(0).fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                    n_docs, n_tokens = n_docs + len(some), n_tokens + len(flat)
        _put(folder, names)
        yield pa.RecordBatch.from_pydict({"part": [part], "n_docs": [n_docs], "n_tokens": [n_tokens], "width": pa.array([width], pa.int32())})

    ordered = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = ordered.mapInArrow(write, MANIFEST).collect()  # one row for each part
    base, manifest = 0, []
    for row in sorted(parts):
        manifest.append((*row, base))
        base += row["n_tokens"]
    manifest = spark.createDataFrame(manifest, f"{MANIFEST}, base long").repartitionByRange(max(len(manifest), 1), "part")

    def offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                name, attempt = f"offsets-{row['part']:06d}.bin", TaskContext.get().taskAttemptId()
                ends = row["base"] + np.cumsum(_read(store, f"{root}/lengths-{row['part']:06d}.bin", "<u8"), dtype=np.uint64)
                with store.open_output_stream(f"{root}/.{name}-{attempt}") as out:
                    out.write(np.concatenate([np.array([row["base"]], "<u8"), ends.astype("<u8")]).tobytes())
                _put(folder, {name: f".{name}-{attempt}"})
            yield batch

    manifest.mapInArrow(offsets, manifest.schema).write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def _read(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A flat file as an array: mapped into memory where the store is a mounted folder, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of token files: doc_id, start, n_tokens and ``ids`` (unsigned 32-bit, little-endian)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            name = f"{row['part']:06d}.bin"
            tokens, offsets, ids = (_read(store, f"{root}/{kind}-{name}", form) for kind, form in (("tokens", f"<u{row['width']}"), ("offsets", "<u8"), ("ids", "<i8")))
            local = offsets.astype(np.int64) - row["base"]
            for at in range(0, len(ids), 512):
                ends = local[at : at + 513]
                own = np.asarray(ids[at : at + 512])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, mask=own == NO_ID), pa.array(ends[:-1] + row["base"]), pa.array(np.diff(ends)),
                     pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    parts = max(manifest.count(), 1)
    return manifest.repartitionByRange(parts, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    folder = fresh_work_dir(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), folder, default_tokenizer(), end_id=1)
    return read_token_files(spark, folder).selectExpr("doc_id", "start", "n_tokens", "crc32(ids) as ids_crc32")
