"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from gableflow.llm.batches import (
    Batches,
    expand_ranges,
    map_batches,
    build_list_array,
    lengths_to_offsets,
    broadcast_model,
)
from gableflow.llm.configuration_lp import Configuration, round_solution, solve
from gableflow.llm.tokenizing import TextEncoder
from gableflow.storage import materialize

# Pieces are ranked in blocks of at most 2 ** _BLOCK_BITS rows to avoid skew when most have the same length.
_BLOCK_BITS = 16


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split any that exceed `capacity` into full pieces and a remainder.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length` and `ids`.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = broadcast_model(docs.sparkSession, TextEncoder.from_file(tokenizer_path))

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            encoded = encoder.value.encode(batch["text"], end_id)
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
            doc_idx, piece_idx = expand_ranges(
                np.zeros_like(token_counts), -(-token_counts // capacity)
            )
            lengths = np.minimum(capacity, token_counts[doc_idx] - piece_idx * capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": build_list_array(
                        encoded.values, lengths_to_offsets(lengths)
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids array<int>",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and a contiguous `offset`. Each `length` must be between 1 and `capacity`.

    The packing plan is computed from the length histogram alone; executors then assign the n-th piece of each length
    to the plan's n-th slot of that length. Ties between equal-length pieces depend on input partitioning and order.
    Other columns are passed through and shuffled once; existing `sequence_id` and `offset` columns are replaced.
    """
    payload = pieces.drop("sequence_id", "offset")
    indexed = materialize(
        payload.select(
            monotonically_increasing_id().alias("row"), struct("*").alias("piece")
        )
    )
    lengths = indexed.select(
        "row", shiftright("row", _BLOCK_BITS).alias("block"), col("piece.length")
    )
    block_counts = lengths.groupBy("length", "block").count()

    counts = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in lengths.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        counts[length] = count
    slots = broadcast_model(
        pieces.sparkSession, _Slots.of(round_solution(solve(counts), counts), counts)
    )

    def assign_slots(batches: Batches) -> Batches:
        for batch in batches:
            sequence_id, offset = slots.value.locate(
                batch["length"].to_numpy(), batch["rank"].to_numpy()
            )
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": sequence_id, "offset": offset}
            )

    block_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("block")
    ) - col("count")
    rank_in_block = (
        row_number().over(Window.partitionBy("length", "block").orderBy("row")) - 1
    )
    ranked = lengths.join(
        block_counts.withColumn("earlier", block_offset), ["length", "block"]
    )
    ranked = ranked.select(
        "row", "length", (col("earlier") + rank_in_block).alias("rank")
    )
    assignments = map_batches(
        ranked, assign_slots, "row long, sequence_id long, offset long"
    )
    return indexed.join(assignments.hint("shuffle_hash"), "row").select(
        "piece.*", "sequence_id", "offset"
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Return the rows of `split_into_pieces`, each with its `sequence_id` and `offset`.

    Every input row is packed, including duplicates and rows with a null `doc_id`. A null or empty text encodes to
    just `end_id`. Columns other than `doc_id` and `text` are ignored, and empty input returns no pieces.
    """
    return pack_pieces(
        split_into_pieces(docs, tokenizer_path, capacity, end_id), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its unpadded `ids`, and the `doc_ids` and `offsets` needed for an attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            flatten("parts.ids").alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


@dataclass(frozen=True)
class _Slots:
    """Lookup table of a packing plan's slots, sorted by length, with one run per (configuration, length) pair."""

    first_of_length: np.ndarray
    first_of_run: np.ndarray
    first_sequence: np.ndarray
    first_offset: np.ndarray
    per_sequence: np.ndarray

    @classmethod
    def of(cls, plan: Counter[Configuration], counts: np.ndarray) -> _Slots:
        runs, sequence_id = [], 0
        for configuration, copies in sorted(plan.items(), reverse=True):
            offset = 0
            for length, num_slots in Counter(configuration).items():
                runs.append((length, sequence_id, offset, num_slots, copies))
                offset += length * num_slots
            sequence_id += copies
        _, sequence_ids, offsets, num_slots, copies = (
            np.array(sorted(runs), np.int64).reshape(-1, 5).T
        )
        return cls(
            lengths_to_offsets(counts),
            lengths_to_offsets(num_slots * copies),
            sequence_ids,
            offsets,
            num_slots,
        )

    def locate(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        slot = self.first_of_length[lengths] + ranks
        run = np.searchsorted(self.first_of_run, slot, "right") - 1
        sequence_idx, position = np.divmod(
            slot - self.first_of_run[run], self.per_sequence[run]
        )
        return (
            self.first_sequence[run] + sequence_idx,
            self.first_offset[run] + position * lengths,
        )
