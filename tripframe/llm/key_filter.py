"""A bit filter of keys that tells most rows a later join would drop."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bits of a filter and of each of its slices.
FILTER_BITS, SLICE_BITS = 1 << 28, 1 << 20


def may_have(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a filter may have the keys: true for all it has and a few others."""
    at = keys & (FILTER_BITS - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for batch in batches:
        at = batch.column("key").to_numpy() & (FILTER_BITS - 1)
        np.bitwise_or.at(bits, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))
    for i, part in enumerate(bits.reshape(-1, SLICE_BITS // 8)):
        if part.any():
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([zlib.compress(part, 1)])], ["slice", "bits"])


def _merge_bits(parts: pa.Table) -> pa.Table:
    bits = np.zeros(SLICE_BITS // 8, np.uint8)
    for part in parts.column("bits"):
        bits |= np.frombuffer(zlib.decompress(part.as_py()), np.uint8)
    return pa.table({"slice": parts.column("slice")[:1], "bits": pa.array([bits.tobytes()])})


def key_filter(keys: DataFrame) -> np.ndarray:
    """A filter of the column ``key``, of one size for any corpus.  It only spares rows that
    a later count or join would drop; as it fills up, it spares fewer."""
    bits = np.zeros((FILTER_BITS // SLICE_BITS, SLICE_BITS // 8), np.uint8)
    schema = "slice long, bits binary"
    for row in keys.select("key").mapInArrow(_set_bits, schema).groupBy("slice").applyInArrow(_merge_bits, schema).collect():
        bits[row.slice] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()
