"""Token ids as flat binary files that training jobs map into memory.

Each partition of the corpus becomes one shard of three files:

* ``.bin``: the ids of its documents, one after another, as little-endian
  unsigned integers (16 bits wide if the vocabulary allows, else 32);
* ``.idx``: signed 64-bit offsets, the place in ``.bin`` where each document
  starts, and last the number of ids;
* ``.doc``: signed 64-bit document ids (the smallest value stands for null).

The manifest, a Parquet table, lists the shards in document order with the
number of ids before each (``base``), a prefix sum over the shards' totals.
"""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkline.llm.pieces import library_ids, text_groups
from perkline.llm.storage import new_folder, stored
from perkline.sources.tables import read_table

NULL_ID = -(2**63)
_SHARD = "shard_no long, path string, width int, n_docs long, n_tokens long"


def _open(path: str):
    """File system and path of a file, which may be a URI."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _mapped(path: str, dtype: str) -> np.ndarray:
    """A file as an array: mapped into memory if it is a local or mounted file."""
    from pyarrow import fs

    files, name = _open(path)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(name, dtype=dtype, mode="r") if os.path.getsize(name) else np.empty(0, dtype)
    with files.open_input_file(name) as f:
        return np.frombuffer(f.readall(), dtype=dtype)


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and write the shards under ``folder``; returns the manifest.

    Documents are written in ascending order of their integer id, null ids
    first; each ends with ``end_id``, so an empty or null text has that id
    alone.  Rows that repeat an id are documents of their own, side by side.
    An empty table gives an empty manifest.  A task that runs again writes
    files of its own, and the manifest names those of the attempt that counted.
    """
    def write(batches):
        encoder = library_ids(vocabulary)
        width = 2 if max(encoder.largest_id, end_id) < 2**16 else 4
        end = np.array([end_id], dtype="<u4")
        path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
        files, name = _open(path)
        files.create_dir(os.path.dirname(name), recursive=True)
        lengths, ids = [], []
        with files.open_output_stream(f"{name}.bin") as out:
            for keys, texts in text_groups(batches):
                found = [np.concatenate([x, end]) for x in encoder.of(texts)]
                out.write(np.concatenate(found).astype(f"<u{width}").tobytes())
                lengths += map(len, found)
                ids += keys.fill_null(NULL_ID).to_pylist()
        offsets = np.cumsum([0, *lengths], dtype="<i8")
        for kind, values in ((".idx", offsets), (".doc", np.array(ids, dtype="<i8"))):
            with files.open_output_stream(name + kind) as out:
                out.write(values.tobytes())
        if ids:
            row = {"shard_no": TaskContext.get().partitionId(), "path": path, "width": width,
                   "n_docs": len(ids), "n_tokens": int(offsets[-1])}
            yield pa.RecordBatch.from_pylist([row], pa.schema([
                ("shard_no", pa.int64()), ("path", pa.string()), ("width", pa.int32()),
                ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    shards = source.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, _SHARD)
    # One row for each shard: a window over all of them stays small.
    before = Window.orderBy("shard_no").rowsBetween(Window.unboundedPreceding, -1)
    manifest = stored(shards, "token-shards").withColumn(
        "base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    manifest.write.parquet(f"{folder.rstrip('/')}/manifest")
    return docs.sparkSession.read.parquet(f"{folder.rstrip('/')}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document from the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it.  Each shard is mapped
    into memory by one task, which touches one document at a time.
    """
    def read(batches):
        for batch in batches:
            for shard in batch.to_pylist():
                tokens = _mapped(f"{shard['path']}.bin", f"<u{shard['width']}")
                offsets, ids = _mapped(f"{shard['path']}.idx", "<i8"), _mapped(f"{shard['path']}.doc", "<i8")
                crc = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NULL_ID), pa.array(offsets[:-1] + shard["base"]),
                     pa.array(np.diff(offsets)), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    shards = manifest.select("path", "width", "base")
    return shards.repartition(max(1, shards.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files and list each document's place and checksum from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = write_token_files(read_table(spark, data_dir, "documents"), vocabulary,
                                 new_folder(spark, "token-files"), end_id=1)
    return read_token_files(manifest)
