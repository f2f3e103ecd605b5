"""Find near-duplicate embeddings with an exact cosine similarity join. See `subspaces` for why no pair is missed."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    greatest,
    inline,
    lit,
    log2,
    size,
    struct,
    when,
    zeroifnull,
)

from gableflow.llm.batches import (
    Batches,
    map_batches,
    build_list_array,
    lengths_to_offsets,
    slices,
    utf8_bytes,
)
from gableflow.llm.components import connected_components, union_edges
from gableflow.llm.documents import hash128
from gableflow.llm.subspaces import SCALE, Subspaces, l2_normalize
from gableflow.llm.tiles import TileBatch, compare_in_buckets
from gableflow.storage import materialize


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors of the same label and dimension whose double-precision cosine similarity is at least `min_cosine`.

    Each block of `block_width` rotated coordinates is range-joined on a per-label grid with about one cell per
    `cell_rows` distinct vectors. `block_width`, `cell_rows` and `tile_rows` affect only performance, not the result.
    """

    min_cosine: float = 0.93
    block_width: int = 8
    cell_rows: int = 2048
    tile_rows: int = 4096

    def __post_init__(self):
        if not -1 <= self.min_cosine < 1:
            raise ValueError("min_cosine must be at least -1 and below 1")

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Return each `vec_id` with its degree (`n_links`), smallest connected id (`component_id`) and `kept` flag.

        A vector has no links if its `label` is null, or if its `embedding` is null, empty, all zeros or has a null
        or non-finite element. Rows with a null id are dropped, and duplicate ids resolve to the smallest valid
        (label, embedding). Other columns are ignored, and empty input returns no rows.
        """
        is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
        is_valid = (
            col("label").isNotNull()
            & is_finite
            & exists("embedding", lambda value: value != 0)
        )
        vectors = materialize(
            embeddings.filter(col("vec_id").isNotNull())
            .groupBy(col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(when(is_valid, struct("label", "embedding"))).alias("vector"))
            .withColumn(
                "hash", hash128("vector", when(col("vector").isNull(), col("vec_id")))
            )
        )
        # Before the join, collapse exact duplicates into one weighted node identified by their smallest id.
        aggs = [
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        ]
        nodes = materialize(
            vectors.filter(col("vector").isNotNull()).groupBy("hash").agg(*aggs)
        )
        links = materialize(self._links(nodes.select("node", "copies", "vector.*")))
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        node_stats = nodes.join(degrees, "node", "left").join(
            connected_components(links), "node", "left"
        )
        component_id = coalesce("root", "node", "vec_id")
        return vectors.join(node_stats.drop("vector"), "hash", "left").select(
            "vec_id",
            (zeroifnull("n_links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            component_id.alias("component_id"),
            (col("vec_id") == component_id).alias("kept"),
        )

    def _links(self, nodes: DataFrame) -> DataFrame:
        """Return (`node`, `other`) edges that span every component, each with a partial `n_links` count for `node`."""
        nodes = nodes.withColumn("dims", size("embedding"))
        grid_bits = greatest(ceil(log2(count("*") / self.cell_rows)), lit(0)).alias(
            "grid_bits"
        )
        with_grid = nodes.join(
            materialize(nodes.groupBy("label", "dims").agg(grid_bits)),
            ["label", "dims"],
        )
        schema = f"{with_grid.schema.toDDL()}, rotated binary, cells array<struct<block long, cell long, home boolean>>"
        with_cells = materialize(map_batches(with_grid, self._place, schema))
        entries = with_cells.select(
            "label", "dims", "node", "copies", "embedding", "rotated", inline("cells")
        )
        bucket_cols = ["label", "dims", "block", "cell"]
        schema = "node long, other long, n_links long"
        return compare_in_buckets(
            entries, bucket_cols, "node", self.tile_rows, self._compare, schema
        )

    def _place(self, batches: Batches) -> Batches:
        get_rotation = functools.lru_cache(maxsize=4)(Subspaces.rotation)
        for batch in batches:
            grid_keys = np.stack(
                [batch["dims"].to_numpy(), batch["grid_bits"].to_numpy()], axis=1
            )
            for dims, grid_bits in np.unique(grid_keys, axis=0).tolist():
                rows = batch.filter((grid_keys == (dims, grid_bits)).all(axis=1))
                space = Subspaces(dims, self.block_width, self.min_cosine)
                rotated = np.rint(
                    _normalize_embeddings(rows) @ get_rotation(space) * SCALE
                ).astype("<i2")
                assignments = [
                    space.cells(block, grid_bits)
                    for block in np.hsplit(rotated, space.blocks)
                ]
                block = np.repeat(
                    np.arange(space.blocks),
                    [len(assignment[0]) for assignment in assignments],
                )
                point, cell, is_home = map(np.concatenate, zip(*assignments))
                cells = pa.StructArray.from_arrays(
                    [block, cell, is_home], ["block", "cell", "home"]
                )
                packed = slices(
                    rotated.view(np.uint8).ravel(),
                    rotated[0].nbytes * np.arange(len(rows) + 1),
                )
                point_cells = build_list_array(
                    cells.take(np.argsort(point, kind="stable")),
                    lengths_to_offsets(np.bincount(point)),
                )
                yield rows.append_column(
                    "rotated", packed.cast(pa.binary())
                ).append_column("cells", point_cells)

    def _compare(self, tiles: TileBatch) -> pa.RecordBatch:
        nodes = tiles.column("node")
        copies = tiles.column("copies")
        n_links = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for start, stop in itertools.pairwise(tiles.bounds):
            for left, right in self._linked_pairs(
                tiles.rows[start:stop], tiles.starts[start:stop] - start
            ):
                np.add.at(n_links, start + left, copies[start + right])
                np.add.at(n_links, start + right, copies[start + left])
                union_edges(roots, start + left, start + right)
        return pa.record_batch(
            {"node": nodes, "other": nodes[roots], "n_links": n_links}
        ).filter(n_links > 0)

    def _linked_pairs(
        self, tile: pa.RecordBatch, pair_starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a tile's verified pairs. A pair that is a candidate in several blocks is emitted only for the first."""
        space = Subspaces(tile["dims"][0].as_py(), self.block_width, self.min_cosine)
        block = tile["block"][0].as_py()
        rotated = (
            utf8_bytes(tile["rotated"])[0]
            .view("<i2")
            .reshape(len(tile), space.blocks, self.block_width)
        )
        is_home = tile["home"].to_numpy(zero_copy_only=False)
        unit_vecs = _normalize_embeddings(tile)
        for query, neighbour in space.range_join(
            rotated[:, block], np.flatnonzero(is_home)
        ):
            left = np.minimum(query, neighbour)
            right = np.maximum(query, neighbour)
            is_canonical = (right >= pair_starts[left]) & (
                (query < neighbour) | ~is_home[neighbour]
            )
            left = left[is_canonical]
            right = right[is_canonical]
            for earlier_block in range(block):
                diffs = (
                    rotated[left, earlier_block].astype(np.int64)
                    - rotated[right, earlier_block]
                )
                is_new = np.einsum("ij,ij->i", diffs, diffs) > space.budget
                left, right = left[is_new], right[is_new]
            for chunk in np.array_split(
                np.arange(len(left)), len(left) * space.dims // 2**20 + 1
            ):
                linked = chunk[
                    np.einsum(
                        "ij,ij->i", unit_vecs[left[chunk]], unit_vecs[right[chunk]]
                    )
                    >= self.min_cosine
                ]
                yield left[linked], right[linked]


def _normalize_embeddings(batch: pa.RecordBatch) -> np.ndarray:
    return l2_normalize(batch["embedding"].flatten().to_numpy().reshape(len(batch), -1))
