"""Write a corpus as token shards that are pre-shuffled into training order.

Each document's token ids, followed by an end token, are concatenated into one stream that is split
into fixed-length sequences. A keyed permutation assigns each sequence a *slot*. Slot ``s`` is
record ``s % shard_sequences`` of shard ``s // shard_sequences``, so a trainer can read the files
sequentially and resume from any slot number.

The output folder contains ``shard-NNNNNNNN.bin`` (raw little-endian ids), the Parquet table
``index`` with one row per sequence, and ``manifest.json``, which is written last.
"""

import hashlib
import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.corpus import row_key, materialize_stage
from tickloom.llm.crowds import salt_hot_keys
from tickloom.llm.ragged import (
    from_byte_buffer,
    to_byte_buffer,
    ranges,
    split_batches_by_size,
)
from tickloom.llm.text import null_to_empty
from tickloom.llm.tokenizer import Tokenizer
from tickloom.sources.folders import Location
from tickloom.sources.scratch import release_materialized, transient_shuffles

FEISTEL_ROUNDS = 8
# Number of buckets in the token stream; only one total per bucket is collected to the driver.
STREAM_BUCKETS = 65_536
_CHUNKS_SCHEMA = "slot long, sequence long, start long, doc_id long, ids binary"
_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(("slot", "sequence", "shard", "byte_offset", "n_tokens"), pa.int64())
    | {"doc_ids": pa.list_(pa.int64()), "sha256": pa.string()}
)


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to read a folder of shards."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes


def permute(indices: np.ndarray, count: int, key: str) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(count)`` determined by ``key``.

    A Feistel network permutes the range up to the next power of four. Out-of-range results go
    through the network again (cycle-walking), fewer than four times on average. No lookup table is
    stored.
    """
    half_bits = max(1, ((count - 1).bit_length() + 1) // 2)
    subkeys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left, right = np.divmod(permuted[pending], 1 << half_bits)
        for subkey in subkeys:
            left, right = right, left ^ (
                _splitmix64(right + subkey) >> (64 - half_bits)
            )
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= count]
    return permuted.astype(np.int64)


def write_token_shards(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    key: str = "epoch-0",
    sequence_length: int = 2_048,
    shard_sequences: int = 4_096,
    end_token: str = "<|endoftext|>",
    waves: int = 3,
) -> DataFrame:
    """Write token shards to a new or empty ``folder`` that both Spark and PyArrow can access.

    Returns the index: ``slot``, ``sequence`` (its position in the stream), ``shard``,
    ``byte_offset``, ``n_tokens``, ``doc_ids`` and the record's ``sha256``. Shards are written in
    ``waves`` passes, so shuffle files hold only one pass's tokens at a time. Each shard is staged
    and renamed once complete, task retries write identical bytes, and staging files from failed
    tasks are removed at the end.

    The output depends on the rows and the ``key``, not on row order or partitioning. A null or
    empty text produces only an end token, and a long one spans multiple sequences. The stream's
    last sequence is padded with end tokens, which ``n_tokens`` excludes. Duplicate rows are all
    written, and heavily duplicated ones are salted to spread them across the stream. A null id is
    null in ``doc_ids``. Other columns are ignored; empty input produces a manifest and no shards.
    """
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError("sequence_length, shard_sequences and waves must be positive")
    spark = docs.sparkSession
    if Location(spark, f"{folder}/*").matches():
        raise FileExistsError(f"{folder} is not empty")
    target = Location(spark, folder)
    target.make_folder()
    uri = target.uri()
    end_id = tokenizer.special_ids[end_token.encode()]
    dtype = "<u2" if tokenizer.size <= 1 << 16 else "<u4"

    stream = materialize_stage(
        _assign_buckets(_tokenize_with_eos(docs, tokenizer, end_id, dtype), key)
    )
    bucket_sizes = np.zeros(STREAM_BUCKETS, np.int64)
    nonempty_buckets = (
        stream.groupBy("bucket").agg(F.sum("n_tokens").alias("total")).toArrow()
    )
    bucket_sizes[nonempty_buckets["bucket"].to_numpy()] = nonempty_buckets[
        "total"
    ].to_numpy()
    manifest = Manifest(
        int(bucket_sizes.sum()), sequence_length, shard_sequences, dtype, end_id, key
    )

    shards_per_wave = max(1, -(-manifest.n_shards // waves))
    n_partitions = min(
        shards_per_wave, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    with transient_shuffles(spark), _staging_folder(spark, folder) as staging_name:
        write_partition = partial(
            _write_shards, uri=uri, drafts=staging_name, manifest=manifest
        )
        for first_shard in range(0, max(1, manifest.n_shards), shards_per_wave):
            slots = range(
                first_shard * shard_sequences,
                (first_shard + shards_per_wave) * shard_sequences,
            )
            chunks = _split_at_sequence_boundaries(
                stream, np.cumsum(bucket_sizes) - bucket_sizes, manifest, slots
            )
            # Slots are dense, so shards can be range-partitioned evenly without sampling.
            partition_id = expr(
                f"(slot div {shard_sequences} - {first_shard}) * {n_partitions} div {shards_per_wave}"
            )
            partitioned = chunks.repartitionById(n_partitions, partition_id.cast("int"))
            sorted_chunks = partitioned.sortWithinPartitions("slot", "start")
            index = sorted_chunks.mapInArrow(
                write_partition, from_arrow_schema(_INDEX_SCHEMA)
            )
            index.write.mode("append").parquet(f"{folder}/index")
    release_materialized(stream)

    fs, root = FileSystem.from_uri(uri)
    with fs.open_output_stream(f"{root}/manifest.json") as out:
        out.write(json.dumps(asdict(manifest)).encode())
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences of a completed folder in training order, starting at ``first_slot``."""
    fs, root = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{root}/manifest.json") as source:
        manifest = Manifest(**json.loads(source.read()))
    slots = range(first_slot, manifest.n_sequences)
    for shard, _ in groupby(slots, lambda slot: slot // manifest.shard_sequences):
        with fs.open_input_file(_shard_path(root, shard)) as source:
            source.seek(
                max(0, first_slot - shard * manifest.shard_sequences) * manifest.stride
            )
            while record := source.read(manifest.stride):
                yield np.frombuffer(record, manifest.dtype)


def _tokenize_with_eos(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, dtype: str
) -> DataFrame:
    """Tokenize each document, append the end token and pack the ``ids`` in the shard format."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "content"):
            ids = tokenizer.encode(batch["content"])
            id_offsets = ids.offsets.to_numpy()
            ids_with_eos = np.insert(
                ids.values.to_numpy().astype(dtype), id_offsets[1:], end_id
            )
            offsets = id_offsets + np.arange(len(id_offsets))
            packed = from_byte_buffer(
                ids_with_eos, offsets * ids_with_eos.itemsize
            ).cast(pa.binary())
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "n_tokens": np.diff(offsets),
                    "ids": packed,
                }
            )

    texts = salt_hot_keys(
        docs.select(row_key(), null_to_empty().cast("binary").alias("content"))
    )
    key_type = texts.schema["row_key"].dataType.simpleString()
    return texts.mapInArrow(
        encode_batches, f"row_key {key_type}, n_tokens long, ids binary"
    )


def _assign_buckets(tokenized: DataFrame, key: str) -> DataFrame:
    """Hash each document into a bucket and compute its ``start`` offset within that bucket."""
    hashed = tokenized.withColumn("draw", xxhash64(lit(key), "row_key"))
    bucketed = hashed.withColumn("bucket", pmod("draw", lit(STREAM_BUCKETS)))
    window = Window.partitionBy("bucket").orderBy("draw", "row_key")
    running_total = F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (running_total - col("n_tokens")).alias("start")
    doc_id = col("row_key.doc_id").cast("long").alias("doc_id")
    return bucketed.select("bucket", start, "n_tokens", doc_id, "ids")


def _split_at_sequence_boundaries(
    stream: DataFrame, bucket_starts: np.ndarray, manifest: Manifest, slots: range
) -> DataFrame:
    """Split documents at sequence boundaries, keeping only the chunks assigned to ``slots``."""
    length = manifest.sequence_length

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "ids"):
            start = (
                bucket_starts[batch["bucket"].to_numpy()] + batch["start"].to_numpy()
            )
            stop = start + batch["n_tokens"].to_numpy()
            chunks_per_doc = (stop - 1) // length - start // length + 1
            row_indices = np.repeat(np.arange(len(batch)), chunks_per_doc)
            sequence = ranges(start // length, chunks_per_doc)
            start = np.maximum(start[row_indices], sequence * length)
            sizes = np.minimum(stop[row_indices], (sequence + 1) * length) - start
            offsets = np.concatenate([[0], np.cumsum(sizes)]) * manifest.id_bytes
            ids = from_byte_buffer(to_byte_buffer(batch["ids"])[0], offsets).cast(
                pa.binary()
            )
            slot = permute(sequence, manifest.n_sequences, manifest.key)
            chunks = pa.record_batch(
                [slot, sequence, start, batch["doc_id"].take(row_indices), ids],
                ["slot", "sequence", "start", "doc_id", "ids"],
            )
            yield chunks.filter((slot >= slots.start) & (slot < slots.stop))

    return stream.mapInArrow(split_documents, _CHUNKS_SCHEMA)


@contextmanager
def _staging_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create a staging subfolder for in-progress shards, yield its name and remove it on exit."""
    name = f"_drafts-{uuid4().hex}"
    staging = Location(spark, f"{folder}/{name}")
    staging.make_folder()
    try:
        yield name
    finally:
        staging.remove()


def _write_shards(
    batches: Iterator[pa.RecordBatch], uri: str, drafts: str, manifest: Manifest
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    padding = np.full(
        manifest.sequence_length, manifest.end_id, manifest.dtype
    ).tobytes()
    chunks = (
        chunk
        for batch in split_batches_by_size(batches, "ids")
        for chunk in batch.to_pylist()
    )
    for shard, shard_chunks in groupby(
        chunks, lambda chunk: chunk["slot"] // manifest.shard_sequences
    ):
        staging_path = f"{root}/{drafts}/{uuid4().hex}"
        index_rows = []
        with fs.open_output_stream(staging_path, buffer_size=1 << 20) as out:
            for sequence_key, sequence_chunks in groupby(
                shard_chunks, itemgetter("slot", "sequence")
            ):
                doc_ids, parts = zip(*map(itemgetter("doc_id", "ids"), sequence_chunks))
                n_bytes = sum(map(len, parts))
                record = b"".join([*parts, padding[n_bytes:]])
                digest = hashlib.sha256(record).hexdigest()
                index_rows.append(
                    (
                        *sequence_key,
                        shard,
                        out.tell(),
                        n_bytes // manifest.id_bytes,
                        doc_ids,
                        digest,
                    )
                )
                out.write(record)
        fs.move(staging_path, _shard_path(root, shard))
        yield pa.record_batch(list(zip(*index_rows)), schema=_INDEX_SCHEMA)


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:08d}.bin"


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
