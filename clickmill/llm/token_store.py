"""Compressed on-disk storage for token ids, with random access by document.

Each document is one zstandard frame. Short documents compress poorly on their own, so all frames share a dictionary
trained on serialised token id arrays. A store has the following directory layout:

    manifest.json           id type, end id, dictionary and tokenizer hashes; written last as the commit marker
    data-*/dictionary       the zstandard dictionary
    data-*/frames/*.zst     one file per doc_id range, with frames in ascending doc_id order
    data-*/index/           Parquet: file, byte offset, byte length and token count of each document
    data-*/shards/          Parquet: global token offset of each file

Each task attempt writes a unique file, and only files referenced by the index, which Spark commits, are ever read.
Executor loss or speculative execution can therefore leave orphaned files, but cannot corrupt the store.
"""

import hashlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    octet_length,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clickmill.llm.encoding import Encoder
from clickmill.llm.rows import bounded_sample
from clickmill.llm.text import text_or_empty
from clickmill.sources.files import HadoopFileSystem

_NUMBER = pa.int64()
_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": _NUMBER,
        "file": pa.string(),
        "offset": _NUMBER,
        "length": _NUMBER,
        "start_in_file": _NUMBER,
        "n_tokens": _NUMBER,
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": _NUMBER, "start": _NUMBER, "n_tokens": _NUMBER, "ids": pa.binary()}
)

# The dictionary is trained on documents of at most this many bytes; longer ones compress well without it.
_SHORT_DOCUMENT = 8192
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class TokenStore:
    """A token store at `path`, which must be accessible to both Spark and PyArrow (shared disk, HDFS, S3 or GCS)."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int,
        *,
        dictionary_bytes: int = 110 << 10,
        dictionary_documents: int = 2000,
        level: int = 3,
    ) -> None:
        """Tokenize each row's `text`, append `end_id` and write the token ids in ascending `doc_id` order.

        The dictionary is trained on at most `dictionary_documents` short documents and affects only file size.
        Null or empty text is encoded as just `end_id`. All rows are written, including duplicates; null ids sort
        last and ties are broken by text hash. Other columns are ignored. Empty input produces an empty store.
        A committed store is never overwritten: writing to it raises `FileExistsError`.
        """
        fs = HadoopFileSystem(self.spark, self.path)
        if fs.exists(self._manifest):
            raise FileExistsError(f"{self.path} holds a token store already")
        definition = Path(tokenizer_path).read_text("utf-8")
        encoder = Encoder(definition, end_id)
        texts = documents.select(
            col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
        )
        dictionary = _train_dictionary(
            texts, encoder, dictionary_bytes, dictionary_documents
        )
        data_dir = fs.new_folder(self.path, "data")
        try:
            fs.create_bytes(f"{data_dir.path}/dictionary", dictionary)
            fs.make_folder(frames_path := f"{data_dir.path}/frames")
            settings = {
                "definition": definition,
                "end_id": end_id,
                "dictionary": dictionary,
                "level": level,
            }
            write_shard = partial(
                _write_shard,
                fs.uri(frames_path),
                self.spark.sparkContext.broadcast(settings),
            )
            _range_partition_by_id(texts).mapInArrow(
                write_shard, from_arrow_schema(_INDEX_SCHEMA)
            ).write.parquet(f"{data_dir.path}/index")
            _compute_shard_offsets(self._offsets(data_dir.path)).write.parquet(
                f"{data_dir.path}/shards"
            )
        except BaseException:
            data_dir.remove()
            raise
        manifest = {
            "data": data_dir.path.rpartition("/")[2],
            "id_type": encoder.id_type.str,
            "end_id": end_id,
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "tokenizer_sha256": hashlib.sha256(definition.encode()).hexdigest(),
        }
        fs.commit_json(self._manifest, manifest)

    def manifest(self) -> dict[str, Any]:
        return HadoopFileSystem(self.spark, self.path).read_json(self._manifest)

    def index(self) -> DataFrame:
        """Return each document's `file`, `offset`, `length`, `n_tokens` and `start` (its global token offset)."""
        data_path = f"{self.path}/{self.manifest()['data']}"
        entries = self._offsets(data_path).join(
            self.spark.read.parquet(f"{data_path}/shards"), "file"
        )
        start = col("file_start") + col("start_in_file")
        return entries.select(
            "doc_id", "file", "offset", "length", start.alias("start"), "n_tokens"
        )

    def read(self, doc_ids: Collection[int] | None = None) -> DataFrame:
        """Read all or selected documents as `doc_id`, `start`, `n_tokens` and `ids` (little-endian 32-bit integers).

        Only the byte ranges of the requested documents are read. A dictionary hash mismatch or a frame checksum
        failure raises an error.
        """
        fs = HadoopFileSystem(self.spark, self.path)
        manifest = self.manifest()
        data_path = f"{self.path}/{manifest['data']}"
        dictionary = fs.read_bytes(f"{data_path}/dictionary")
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary of {self.path} is not the one that its documents were written with"
            )
        entries = (
            self.index()
            if doc_ids is None
            else self.index().where(col("doc_id").isin(list(doc_ids)))
        )
        read_frames = partial(
            _read_frames, fs.uri(f"{data_path}/frames"), dictionary, manifest["id_type"]
        )
        return entries.mapInArrow(read_frames, from_arrow_schema(_DOCUMENT_SCHEMA))

    @property
    def _manifest(self) -> str:
        return f"{self.path}/manifest.json"

    def _offsets(self, data_path: str) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{data_path}/index"
        )


def _train_dictionary(
    texts: DataFrame, encoder: Encoder, max_bytes: int, n_documents: int
) -> bytes:
    short_text = when(octet_length("text") <= _SHORT_DOCUMENT, col("text")).otherwise(
        ""
    )
    sample = bounded_sample(texts.select(short_text.alias("text")), n_documents)
    token_arrays = list(
        encoder.encode(pa.array([row.text for row in sample.collect()], pa.string()))
    )
    try:
        return zstandard.train_dictionary(
            max_bytes, token_arrays, k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Any bytes are a valid dictionary, and the raw samples are the most likely to recur.
        return b"".join(token_arrays)[:max_bytes]


def _range_partition_by_id(texts: DataFrame) -> DataFrame:
    """Range-partition and sort by `doc_id`. Breaking ties by input partition mitigates skew from duplicate rows."""
    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text"), "split"
    return (
        texts.withColumn("split", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )


def _compute_shard_offsets(index: DataFrame) -> DataFrame:
    """Compute each file's global token offset. The window runs over one row per file rather than per document."""
    shards = index.groupBy("file").agg(F.sum("n_tokens").alias("file_tokens"))
    return shards.withColumn(
        "file_start",
        F.sum("file_tokens").over(Window.orderBy("file")) - col("file_tokens"),
    )


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_shard(
    folder_uri: str, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to one file and yield their index rows."""
    settings = shared.value
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in settings:
        settings["encoder"] = Encoder(settings["definition"], settings["end_id"])
    encoder = settings["encoder"]
    dictionary = zstandard.ZstdCompressionDict(settings["dictionary"])
    compressor = zstandard.ZstdCompressor(
        settings["level"], dictionary, write_checksum=True, write_dict_id=False
    )
    fs, folder = _open_folder(folder_uri)
    file_name = f"{TaskContext.get().partitionId():08d}-{uuid4().hex[:12]}.zst"
    byte_offset = token_offset = 0
    with fs.open_output_stream(
        f"{folder}/{file_name}", compression=None, buffer_size=1 << 20
    ) as file:
        for batch in batches:
            entries = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
            ):
                length, n_tokens = (
                    file.write(compressor.compress(ids)),
                    len(ids) // encoder.id_type.itemsize,
                )
                entries.append(
                    (doc_id, file_name, byte_offset, length, token_offset, n_tokens)
                )
                byte_offset, token_offset = (
                    byte_offset + length,
                    token_offset + n_tokens,
                )
            yield _record_batch(entries, _INDEX_SCHEMA)


def _read_frames(
    folder_uri: str, dictionary: bytes, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _open_folder(folder_uri)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    sort_keys = [("file", "ascending"), ("offset", "ascending")]
    entries = (
        entry for batch in batches for entry in batch.sort_by(sort_keys).to_pylist()
    )
    documents, buffered_bytes = [], 0
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        with fs.open_input_file(f"{folder}/{file_name}") as file:
            for entry, frame in _fetch_frames(file, file_entries):
                ids = np.frombuffer(decompressor.decompress(frame), id_type).astype(
                    "<u4"
                )
                documents.append(
                    (entry["doc_id"], entry["start"], len(ids), ids.tobytes())
                )
                if (buffered_bytes := buffered_bytes + ids.nbytes + 64) >= _BATCH_BYTES:
                    yield _record_batch(documents, _DOCUMENT_SCHEMA)
                    documents, buffered_bytes = [], 0
    yield _record_batch(documents, _DOCUMENT_SCHEMA)


def _fetch_frames(
    file: pa.NativeFile, entries: Iterator[dict]
) -> Iterator[tuple[dict, memoryview]]:
    """Yield each index entry with its frame, coalescing adjacent reads because object stores charge per request."""
    pending: list[dict] = []

    def read_range() -> Iterator[tuple[dict, memoryview]]:
        start_offset = pending[0]["offset"]
        content = memoryview(
            file.read_at(sum(entry["length"] for entry in pending), start_offset)
        )
        return (
            (entry, content[entry["offset"] - start_offset :][: entry["length"]])
            for entry in pending
        )

    for entry in entries:
        is_contiguous = (
            not pending
            or entry["offset"] == pending[-1]["offset"] + pending[-1]["length"]
        )
        if not is_contiguous or (
            pending and entry["offset"] - pending[0]["offset"] >= _BATCH_BYTES
        ):
            yield from read_range()
            pending = []
        pending.append(entry)
    yield from read_range()


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
