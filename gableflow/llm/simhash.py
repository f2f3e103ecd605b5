"""Near-duplicate document detection using SimHash fingerprints and bit-sliced Hamming comparison."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    lower,
    lpad,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from gableflow.llm.batches import limit_arrow_batch_size
from gableflow.llm.bit_slices import find_hamming_pairs, unpack_bits
from gableflow.llm.components import connected_components, union_edges
from gableflow.llm.documents import document_key, with_document_key
from gableflow.llm.tiles import TileBatch, compare_in_buckets
from gableflow.storage import materialize

HASH_SEED = 42
_SHINGLES_PER_CHUNK = 2**15


def fingerprint(text_col: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of a text's XXH64 shingle hashes, duplicates included.

    Only A to Z are lower-cased. A text shorter than `shingle_words` is one shingle. Null and blank texts hash to zero.
    """

    def hash_text(text_bytes: bytes | None) -> int:
        words = (text_bytes or b"").lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(
                *(
                    itertools.islice(words, offset, None)
                    for offset in range(shingle_size)
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)),
            np.uint64,
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
            bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_CHUNK]).sum(
                axis=0, dtype=np.uint16
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
            "little",
            signed=True,
        )

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(hash_text, texts.cast(pa.large_binary()).to_pylist()), pa.int64()
        )

    return arrow_udf(hash_batch, "long")(text_col)


def link_fingerprints(
    distinct_df: DataFrame, radius: int, tile_rows: int = 16_384
) -> DataFrame:
    """Return edges (`node`, `other`) that connect all `fingerprint` values within Hamming distance `radius`.

    Two such values match on at least one of `radius + 1` bit bands, so only values that share a band are compared.
    Each task emits a spanning forest of its matches rather than all pairs.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    band_boundaries = [64 * band // (radius + 1) for band in range(radius + 2)]
    bands = [
        struct(
            shiftrightunsigned(
                shiftleft("fingerprint", 64 - end), 64 - end + start
            ).alias("band"),
            lit(end % 64).alias("band_end"),
        )
        for start, end in itertools.pairwise(band_boundaries)
    ]

    def find_edges(tiles: TileBatch) -> pa.RecordBatch:
        fingerprints = tiles.column("fingerprint")
        shift = tiles.column("band_end").astype(np.uint64)
        # Rotate the shared band to the last bit planes so non-matching blocks can be pruned after the first few.
        rotated = (
            fingerprints.view(np.uint64) >> shift
            | fingerprints.view(np.uint64) << (64 - shift) % 64
        )
        roots = np.arange(len(fingerprints))
        for left, right in find_hamming_pairs(
            rotated, tiles.starts, tiles.stops, radius
        ):
            union_edges(roots, left, right)
        return pa.record_batch(
            {"node": fingerprints, "other": fingerprints[roots]}
        ).filter(fingerprints != fingerprints[roots])

    bands_df = distinct_df.select("fingerprint", inline(array(*bands)))
    return compare_in_buckets(
        bands_df,
        ["band", "band_end"],
        "fingerprint",
        tile_rows,
        find_edges,
        "node long, other long",
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return DataFrames mapping `doc` to `fingerprint`, fingerprint to component `root`, and root to `first` doc."""
    limit_arrow_batch_size(docs.sparkSession)
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        docs.select(document_key().alias("doc"), fingerprint_col)
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    )
    roots_df = connected_components(
        link_fingerprints(distinct_df, radius)
    ).withColumnRenamed("node", "fingerprint")
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    return (
        fingerprints_df,
        components_df.drop("first"),
        materialize(components_df.groupBy("root").agg(F.min("first").alias("first"))),
    )


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id` (the smallest id in its connected component).

    Fingerprints are deduplicated before the search, so a large group of copies costs no more than one document.
    Null and blank texts share the fingerprint zero. Rows with a null or duplicate id are matched like any other; a
    group with only null ids has a null `component_id`. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df, components_df, representatives_df = _group_near_duplicates(
        docs, shingle_words, radius
    )
    return fingerprints_df.join(
        components_df.join(representatives_df, "root"), "fingerprint"
    ).select(
        "doc.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Deduplicate each `simhash_groups` group to one row with the smallest id, preserving all columns."""
    _, _, representatives_df = _group_near_duplicates(docs, shingle_words, radius)
    retained_keys_df = representatives_df.select(col("first").alias("doc")).hint(
        "shuffle_hash"
    )
    return (
        with_document_key(docs)
        .join(retained_keys_df, "doc", "left_semi")
        .dropDuplicates(["doc"])
        .select("row.*")
    )
