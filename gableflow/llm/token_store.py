"""Store a corpus as one concatenated array of token ids, with Elias-Fano encoded document boundaries.

A store is a directory of shards in ascending `doc_id` order and a Parquet `manifest`, written last, that records
each shard's offset in the global array. All numbers are little-endian. Each shard contains, in order:

- the token ids of its documents, 2 bytes each, or 4 if the vocabulary requires it;
- the document start offsets, followed by the total token count, as an Elias-Fano sequence;
- each `doc_id` relative to the first, also as an Elias-Fano sequence;
- a fixed-size footer, see `_FOOTER_FORMAT`.
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gableflow import storage
from gableflow.llm import files
from gableflow.llm.batches import (
    BATCH_BYTES,
    Batches,
    chunk_by_size,
    map_batches,
    build_list_array,
    lengths_to_offsets,
    broadcast_model,
)
from gableflow.llm.elias_fano import EliasFano
from gableflow.llm.tokenizing import TextEncoder, serialize_ids

_MAGIC = b"GFTOKEN1"
_FOOTER_FORMAT = "<qIIB8s"  # first doc_id, boundary index bytes, doc id index bytes, bytes per token id, magic
_SHARD_SCHEMA = "shard string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, boundary_bytes long"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**27,
) -> DataFrame:
    """Tokenize each text in full, append `end_id` and write a new store at `path`. Returns the manifest.

    A shard is closed after the batch that brings it to `shard_tokens`. A null or empty text is stored as just
    `end_id`. Rows with a duplicate `doc_id` are all stored, ordered by text; rows with a null `doc_id` cannot be
    looked up and are dropped. Other columns are ignored, and empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    encoder = TextEncoder.from_file(tokenizer_path)
    id_width = 2 if max(end_id, *encoder.tokenizer.get_vocab().values()) < 2**16 else 4
    encoder_bc = broadcast_model(spark, encoder)
    store_dir = files.create_output_dir(spark, path)

    def write_shards(batches: Batches) -> Batches:
        encoded_batches = (
            (batch["doc_id"].to_numpy(), encoder_bc.value.encode(batch["text"], end_id))
            for batch in batches
        )
        for shard_idx, first_batch in enumerate(encoded_batches):
            shard_name = (
                f"shard-{TaskContext.get().partitionId():07d}-{shard_idx:05d}.tokens"
            )
            with files.create_file(f"{store_dir}/{shard_name}") as out:
                stats = _write_shard(
                    out,
                    itertools.chain([first_batch], encoded_batches),
                    id_width,
                    shard_tokens,
                )
            yield pa.RecordBatch.from_pylist([{"shard": shard_name, **stats}])

    texts = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    # This unpartitioned window only processes one row per shard.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    manifest = map_batches(sorted_texts, write_shards, _SHARD_SCHEMA).withColumn(
        "start", start_offset
    )
    return storage.write_table(manifest, f"{store_dir}/manifest")


def _write_shard(
    out: pa.NativeFile,
    encoded_batches: Iterable[tuple[np.ndarray, pa.ListArray]],
    id_width: int,
    shard_tokens: int,
) -> dict[str, int]:
    doc_ids, lengths, n_tokens = [], [], 0
    for batch_doc_ids, token_ids in encoded_batches:
        out.write(token_ids.values.to_numpy().astype(f"<u{id_width}").tobytes())
        doc_ids.append(
            batch_doc_ids.copy()
        )  # A view would keep the batch's texts in memory.
        lengths.append(token_ids.value_lengths().to_numpy())
        n_tokens += len(token_ids.values)
        if n_tokens >= shard_tokens:
            break
    doc_ids = np.concatenate(doc_ids)
    boundary_index = EliasFano.encode(
        lengths_to_offsets(np.concatenate(lengths))
    ).to_bytes()
    doc_id_index = EliasFano.encode((doc_ids - doc_ids[:1]).view(np.uint64)).to_bytes()
    out.write(
        boundary_index
        + doc_id_index
        + struct.pack(
            _FOOTER_FORMAT,
            doc_ids[0],
            len(boundary_index),
            len(doc_id_index),
            id_width,
            _MAGIC,
        )
    )
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_docs": len(doc_ids),
        "n_tokens": n_tokens,
        "boundary_bytes": len(boundary_index),
    }


class Shard:
    """Random-access shard reader for Spark tasks and training data loaders. Only the index is held in memory."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        if footer_offset < 0 or not (
            footer := file.read_at(struct.calcsize(_FOOTER_FORMAT), footer_offset)
        ).endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        self._first_doc_id, boundary_bytes, doc_id_bytes, self._id_width, _ = (
            struct.unpack(_FOOTER_FORMAT, footer)
        )
        self._boundaries = EliasFano.from_bytes(
            file.read_at(boundary_bytes, footer_offset - doc_id_bytes - boundary_bytes)
        )
        self._names = EliasFano.from_bytes(
            file.read_at(doc_id_bytes, footer_offset - doc_id_bytes)
        )
        self._file = file

    def find(self, first_doc_id: int, last_doc_id: int) -> range:
        """Return the shard-local indices of the documents in an inclusive `doc_id` range."""
        if last_doc_id < self._first_doc_id:
            return range(0)
        first, last = (
            np.uint64([max(0, doc_id - self._first_doc_id)])
            for doc_id in (first_doc_id, last_doc_id)
        )
        return range(self._names.search(first)[0], self._names.search(last, "right")[0])

    def read(self, doc_indices: range, shard_offset: int = 0) -> Batches:
        """Yield batches of `doc_id`, `start` and `ids` for consecutive documents.

        `shard_offset` is the shard's offset in the global token array.
        """
        bounds = self._boundaries.take(
            np.arange(doc_indices.start, doc_indices.stop + 1)
        ).astype(np.int64)
        doc_ids = (
            self._names.take(np.array(doc_indices)).view(np.int64) + self._first_doc_id
        )
        for chunk in chunk_by_size(np.diff(bounds), BATCH_BYTES // 4):
            offsets = bounds[chunk.start : chunk.stop + 1]
            data = self._file.read_at(
                self._id_width * (offsets[-1] - offsets[0]), self._id_width * offsets[0]
            )
            token_ids = build_list_array(
                np.frombuffer(data, f"<u{self._id_width}").astype(np.int32),
                offsets - offsets[0],
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[chunk],
                    "start": shard_offset + offsets[:-1],
                    "ids": token_ids,
                }
            )


def read_token_store(
    spark: SparkSession,
    path: str,
    first_doc_id: int = -(2**63),
    last_doc_id: int = 2**63 - 1,
    as_bytes: bool = False,
) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the global array and token `ids`, including the end id.

    Given an inclusive `doc_id` range, only the matching shards and byte ranges are read. With `as_bytes`, `ids`
    uses the binary format of `ids_to_bytes`, which avoids per-element conversion in Spark.
    """
    store_dir = storage.qualify_path(spark, path)
    overlaps_range = (col("last_doc_id") >= first_doc_id) & (
        col("first_doc_id") <= last_doc_id
    )
    shards = (
        spark.read.parquet(f"{store_dir}/manifest")
        .filter(overlaps_range)
        .select("shard", "start")
    )

    def read_shards(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with files.open_file(f"{store_dir}/{entry['shard']}") as file:
                shard = Shard(file)
                for docs in shard.read(
                    shard.find(first_doc_id, last_doc_id), entry["start"]
                ):
                    yield (
                        docs.set_column(2, "ids", serialize_ids(docs["ids"]))
                        if as_bytes
                        else docs
                    )

    partitioned_shards = shards.repartition(max(1, shards.count()))
    id_type = "binary" if as_bytes else "array<int>"
    return map_batches(
        partitioned_shards, read_shards, f"doc_id long, start long, ids {id_type}"
    )
