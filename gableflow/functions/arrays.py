"""Column helpers for building array and map literals, computed arrays and MLlib vectors."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    map_from_entries,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

_SPARSE_VECTOR_TAG = 0


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is a single plan node regardless of length. Catalyst parses it only once."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def constant_map(mapping: Mapping, key_type: str, value_type: str) -> Column:
    """Build a map literal. Spark map lookups are linear scans, so keep it small and put the most common keys first."""
    entries = [{"key": key, "value": value} for key, value in mapping.items()]
    return map_from_entries(
        constant_array(entries, f"struct<key:{key_type},value:{value_type}>")
    )


def wide_array(values: Sequence[Column]) -> Column:
    """Build an array from dozens of expressions while keeping the generated code JIT-compilable.

    Whole-stage codegen would inline them all into one method too large to JIT-compile, which runs several times
    slower. An identity lambda makes Spark generate this projection separately, split into short methods.
    """
    return concat(
        transform(array(*values[:1]), lambda value: value), array(*values[1:])
    )


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector entirely in the JVM, using the JSON representation of `VectorUDT`."""
    vector_struct = struct(
        lit(_SPARSE_VECTOR_TAG).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = to_json(struct(vector_struct.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
