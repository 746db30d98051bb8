"""Store token ids as raw binary shards, with a minimal perfect hash index from document id to location.

    shards/NNNNNN.bin   raw little-endian token ids, sorted by ascending ``doc_id`` within and across files
    index/NNNNNN.bin    the index for one hash partition of document ids: header, hash words, slots, entries
    manifest/           Parquet: each shard's global offset (``first_token``) and token count (``shard_tokens``)
    format.json         the token id dtype and the number of index partitions; written last as a success marker

A lookup reads only a header, one or two hash words, a slot, its entries and the payload, regardless of corpus size.
Tasks write to a unique temporary file and then rename it, so retries are idempotent. The output directory can be on
any file system accessible to both Spark and PyArrow.
"""

import json
import math
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    xxhash64,
)

from feedmill.llm import arrays, texts
from feedmill.llm.encoding import Encoder
from feedmill.llm.perfect_hash import WORD_DTYPE, PerfectHash, fingerprints
from feedmill.session import ship_package
from feedmill.sources.files import Location, escape_glob
from feedmill.sources.scratch import Scratch

_HEADER_DTYPE = np.dtype([("n_slots", "<u4"), ("level_sizes", "<u4", 63)])
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("first_entry", "<i4"), ("n_entries", "<i4")]
)
_ENTRY_DTYPE = np.dtype([("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")])
_LOCATION_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens bigint"

_ENCODE_BATCH_BYTES = 4 << 20
_READ_BATCH_TOKENS = 1 << 20


@dataclass(frozen=True)
class TokenShards:
    """Reader for a sharded token dataset. Spark accesses it through ``folder``, and tasks through ``uri``."""

    folder: str
    uri: str
    id_type: str
    parts: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenShards":
        uri = Location(spark, folder).uri()
        with _open_input_file(f"{uri}/format.json") as file:
            return cls(folder, uri, **json.loads(file.read()))

    def get(self, doc_id: int | None) -> list[np.ndarray]:
        """Return the token ids of each document with this ``doc_id``, using a few small reads and no Spark job."""
        partition_id = (
            zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % self.parts
        )
        return list(
            self._payloads(self._locate(partition_id, pa.array([doc_id], pa.int64())))
        )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for every document whose ``doc_id`` is in ``keys_df``.

        ``start`` is the document's global token offset, and ``ids`` holds its token ids as little-endian unsigned
        32-bit integers. An unknown key returns no row, barring a fingerprint collision (probability 1 in 2^32).
        """

        def locate_documents(table: pa.Table) -> pa.Table:
            return pa.table(
                self._locate(table["part"][0].as_py(), table["doc_id"].combine_chunks())
            )

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in arrays.chunk_by_size(
                    batch["n_tokens"].to_numpy(), _READ_BATCH_TOKENS
                ):
                    payloads = [
                        ids.astype("<u4").tobytes()
                        for ids in self._payloads(batch[chunk])
                    ]
                    yield batch[chunk].select(["doc_id", "start"]).append_column(
                        "ids", pa.array(payloads, pa.binary())
                    )

        ship_package(keys_df.sparkSession)
        manifest_df = keys_df.sparkSession.read.parquet(
            escape_glob(f"{self.folder}/manifest")
        )
        requested_df = (
            keys_df.select(col("doc_id").cast("long"))
            .distinct()
            .withColumn("part", _index_partition_id(self.parts))
        )
        return (
            requested_df.groupBy("part")
            .applyInArrow(locate_documents, _LOCATION_SCHEMA)
            .join(manifest_df, "shard")
            .withColumn("start", col("first_token") + col("offset"))
            .repartition("shard", expr(f"offset div {_READ_BATCH_TOKENS >> 4}"))
            .sortWithinPartitions("start")
            .mapInArrow(read_tokens, "doc_id bigint, start bigint, ids binary")
            .selectExpr("doc_id", "start", "octet_length(ids) div 4 AS n_tokens", "ids")
        )

    def _locate(self, partition_id: int, keys: pa.Array) -> pa.RecordBatch:
        with _open_input_file(_index_file(self.uri, partition_id)) as file:
            header = np.frombuffer(
                file.read_at(_HEADER_DTYPE.itemsize, 0), _HEADER_DTYPE
            )[0]
            level_sizes = np.trim_zeros(header["level_sizes"]).tolist()
            words = _FileBackedArray(file, _HEADER_DTYPE.itemsize, WORD_DTYPE)
            slots = _FileBackedArray(file, words.after(sum(level_sizes)), _SLOT_DTYPE)
            entries = _FileBackedArray(
                file, slots.after(int(header["n_slots"])), _ENTRY_DTYPE
            )

            slot_ids = PerfectHash(level_sizes, words).slots(keys)
            keys, candidate_slots = (
                keys.filter(slot_ids >= 0),
                slots[slot_ids[slot_ids >= 0]],
            )
            counts = candidate_slots["n_entries"] * (
                candidate_slots["fingerprint"] == fingerprints(keys)
            )
            locations = entries[
                arrays.concat_ranges(candidate_slots["first_entry"], counts)
            ]
        doc_ids = keys.take(
            arrays.offsets_to_row_indices(arrays.sizes_to_offsets(counts))
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                **{name: locations[name].copy() for name in _ENTRY_DTYPE.names},
            }
        )

    def _payloads(self, locations: pa.RecordBatch) -> Iterator[np.ndarray]:
        itemsize = np.dtype(self.id_type).itemsize
        for shard, entries in groupby(
            zip(*(locations[name].to_pylist() for name in _ENTRY_DTYPE.names)),
            itemgetter(0),
        ):
            with _open_input_file(_shard_file(self.uri, shard)) as file:
                for _, offset, n_tokens in entries:
                    yield np.frombuffer(
                        file.read_at(itemsize * n_tokens, itemsize * offset),
                        self.id_type,
                        n_tokens,
                    )


def write(
    docs_df: DataFrame, folder: str, encoder: Encoder, *, keys_per_part: int = 1 << 18
) -> TokenShards:
    """Tokenize each row's full text and write one shard per ``doc_id`` range, plus an index, to a new directory.

    Null or empty text encodes to just the end-of-text token. Rows with duplicate ids are all written, ordered by text
    hash, and a lookup returns all of them. Null ids sort last and can be looked up with a null key. Empty input
    produces a dataset with no shards.
    """
    spark = docs_df.sparkSession
    output_dir = Location(docs_df.sparkSession, folder)
    if output_dir.children():
        raise FileExistsError(f"{folder} is not empty")
    ship_package(spark)
    uri = output_dir.uri()
    id_type = encoder.id_type
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    sanitized_df = docs_df.select(
        col("doc_id").cast("long"), texts.sanitize_text("text").alias("text")
    )
    sorted_df = sanitized_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shard(
            batches,
            uri,
            TaskContext.get().partitionId(),
            broadcast_encoder.value,
            id_type,
        )

    with Scratch(spark) as scratch:
        locations_df = scratch.keep(
            sorted_df.mapInArrow(write_partition, _LOCATION_SCHEMA)
        )
        shards_df = locations_df.groupBy("shard").agg(
            F.sum("n_tokens").alias("shard_tokens")
        )
        first_token = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
            "shard_tokens"
        )
        shards_df.withColumn("first_token", first_token).write.parquet(
            f"{folder}/manifest"
        )
        n_partitions = max(math.ceil(locations_df.count() / keys_per_part), 1)
        _write_index(locations_df, uri, n_partitions)
    with _atomic_write(f"{uri}/format.json") as file:
        file.write(json.dumps({"id_type": id_type, "parts": n_partitions}).encode())
    broadcast_encoder.destroy()
    return TokenShards.open(spark, folder)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    shard: int,
    encoder: Encoder,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    tokens_written = 0
    with _atomic_write(_shard_file(uri, shard)) as file:
        for batch in chain([first_batch], batches):
            for chunk in texts.chunk_texts(batch["text"], _ENCODE_BATCH_BYTES):
                ids, counts = encoder.encode(batch["text"][chunk])
                file.write(ids.astype(id_type))
                offsets, shards = tokens_written + arrays.sizes_to_offsets(counts)[
                    :-1
                ], np.full(len(counts), shard, np.int32)
                yield pa.record_batch(
                    [batch["doc_id"][chunk], shards, offsets, counts],
                    ["doc_id", *_ENTRY_DTYPE.names],
                )
                tokens_written += len(ids)


def _write_index(locations_df: DataFrame, uri: str, n_partitions: int) -> None:
    def write_index_partition(partition: pa.Table, locations: pa.Table) -> pa.Table:
        with _atomic_write(_index_file(uri, partition["part"][0].as_py())) as file:
            for section in _build_index_sections(locations):
                file.write(section.tobytes())
        return partition

    # Cogroup with all partition ids so that empty partitions also get an index file.
    all_partitions = (
        locations_df.sparkSession.range(n_partitions).toDF("part").groupBy("part")
    )
    cogrouped = all_partitions.cogroup(
        locations_df.withColumn("part", _index_partition_id(n_partitions)).groupBy(
            "part"
        )
    )
    cogrouped.applyInArrow(write_index_partition, "part bigint").write.save(
        format="noop", mode="append"
    )


def _build_index_sections(locations: pa.Table) -> list[np.ndarray]:
    keys = locations["doc_id"].combine_chunks()
    perfect_hash = PerfectHash.build(keys)
    slot_ids = perfect_hash.slots(keys)
    counts = np.bincount(slot_ids)

    header = np.zeros(1, _HEADER_DTYPE)
    slots = np.zeros(len(counts), _SLOT_DTYPE)
    entries = np.zeros(len(keys), _ENTRY_DTYPE)
    header["n_slots"], header["level_sizes"][0, : len(perfect_hash.level_sizes)] = (
        len(slots),
        perfect_hash.level_sizes,
    )
    slots["fingerprint"][slot_ids] = fingerprints(keys)
    slots["first_entry"], slots["n_entries"] = (
        arrays.sizes_to_offsets(counts)[:-1],
        counts,
    )
    for name in _ENTRY_DTYPE.names:
        entries[name] = locations[name].to_numpy()
    return [
        header,
        perfect_hash.words,
        slots,
        entries[np.lexsort((entries["offset"], entries["shard"], slot_ids))],
    ]


def _index_partition_id(n_partitions: int) -> Column:
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % n_partitions


@dataclass(frozen=True)
class _FileBackedArray:
    """A file-backed array of records. Indexing reads only the byte range spanning the requested indices."""

    file: pa.NativeFile
    start: int
    record: np.dtype

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        if not len(indices):
            return np.zeros(0, self.record)
        first = int(indices.min())
        last = int(indices.max())
        buffer = self.file.read_at(
            (last - first + 1) * self.record.itemsize, self.after(first)
        )
        return np.frombuffer(buffer, self.record)[indices - first]

    def after(self, n_records: int) -> int:
        return self.start + n_records * self.record.itemsize


def _shard_file(uri: str, shard: int) -> str:
    return f"{uri}/shards/{shard:06d}.bin"


def _index_file(uri: str, partition_id: int) -> str:
    return f"{uri}/index/{partition_id:06d}.bin"


def _open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a temporary file that is renamed to ``uri`` on success and deleted on failure or cancellation."""
    file_system, path = FileSystem.from_uri(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    file = file_system.open_output_stream(temp_path)
    try:
        with file:
            yield file
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)
