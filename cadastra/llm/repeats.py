"""A pair of Bloom filters that tells which hashes more than one document holds.

The first filter records hashes seen once, the second those seen again. Tasks send the places
of the bits that their rows set, as differences between neighbours: about a byte and a half
each, however large the filter is. Filters are cut into segments; each is put together from its
places by one task, so the merge is spread over the cluster and no task holds a whole filter.

The merged second filter has no false negatives: what it rejects is held by one document
only and needs no shuffle. What it accepts must still be confirmed exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cadastra.session import shuffles_released

SEGMENTS = 256
_STEP = 1 << 18  # hashes handled at a time, to bound memory
_HELD = 1 << 22  # places that a task gathers before it sends them
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class RepeatFilter:
    """The merged second filter; ``bits`` per segment is a power of two."""

    def __init__(self, segments: np.ndarray, probes: int = 3):
        self.segments = segments  # SEGMENTS x bytes
        self.probes = probes

    def __contains__(self, value: int) -> bool:
        return bool(self.contains(np.array([value], np.uint64))[0])

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each 64-bit hash may be held by more than one document."""
        hit = np.ones(len(hashes), bool)
        for at in range(0, len(hashes), _STEP):
            rows, places = _places(hashes[at:at + _STEP], self.segments.shape[1] * 8, self.probes)
            for place in places:
                hit[at:at + _STEP] &= (self.segments[rows, place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)
        return hit


def _places(hashes: np.ndarray, segment_bits: int, probes: int) -> tuple[np.ndarray, list[np.ndarray]]:
    shift = np.uint64(64 - (segment_bits.bit_length() - 1))
    rows = (hashes * _SPREAD >> np.uint64(56)).astype(np.int64)  # callers may pass mostly small values, such as minima
    return rows, [(hashes * m >> shift).astype(np.int64) for m in _MULTIPLIERS[:probes]]


def _distinct(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different places in ascending order, and which of them came more than once; empties ``held`` to save memory."""
    every = np.concatenate(held)
    held.clear()
    every.sort()
    first = np.append(True, every[1:] != every[:-1])
    return every[first], np.append(~first[1:], False)[first]


def _packed(places: np.ndarray) -> bytes:
    """Sorted places as differences, byte by byte of equal weight, which compresses best."""
    steps = np.diff(places, prepend=np.uint32(0)).astype("<u4")
    return zlib.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("<u4").reshape(-1), dtype=np.int64)


def repeat_filter(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], np.ndarray], expected: int,
                  max_megabytes: int = 128, probes: int = 3) -> RepeatFilter:
    """Build the filter over ``rows``; ``hashes_of`` gives a batch's hashes, one per document holding it.

    Its size follows ``expected`` hashes at 16 bits each and never exceeds ``max_megabytes``,
    which bounds what is sent to every executor. Past that size more hashes are suspected,
    never fewer. Each hash sets ``probes`` bits, up to three: one makes the filter cheaper to
    build and merge, and suits callers that can bear a few suspicions too many.
    """
    wanted = min(max(16 * expected, 1 << 20), max_megabytes << 23)
    segment_bits = 1 << max(12, (wanted // SEGMENTS - 1).bit_length())
    if segment_bits * SEGMENTS > max_megabytes << 23:
        segment_bits //= 2

    def packed_places(held: list[np.ndarray]) -> pa.RecordBatch:
        """The places set in each segment, and which of them were set more than once."""
        places, again = _distinct(held)
        ends = np.searchsorted(places, np.arange(SEGMENTS + 1, dtype=np.int64) * segment_bits)
        filled = [(i, a, b) for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if a < b]
        return pa.record_batch([
            pa.array([i for i, _, _ in filled], pa.int32()),
            pa.array([_packed(places[a:b] - np.uint32(i * segment_bits)) for i, a, b in filled], pa.binary()),
            pa.array([zlib.compress(np.packbits(again[a:b]).tobytes(), 1) for _, a, b in filled], pa.binary())],
            names=["segment", "places", "again"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            hashes = hashes_of(batch)
            for at in range(0, len(hashes), _STEP):
                rows, places = _places(hashes[at:at + _STEP], segment_bits, probes)
                held += [(rows * segment_bits + place).astype(np.uint32) for place in places]
                size += len(rows) * probes
                if size >= _HELD:
                    yield packed_places(held)
                    held, size = [], 0
        if size:
            yield packed_places(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            return pa.record_batch([pa.array([current], pa.int32()), pa.array([zlib.compress(np.packbits(again).tobytes(), 1)], pa.binary())],
                                   names=["segment", "again"])

        current, once, again = None, np.zeros(segment_bits, bool), np.zeros(segment_bits, bool)
        for batch in batches:
            for segment, packed, repeated in zip(*batch.columns):
                if segment.as_py() != current:
                    if current is not None:
                        yield finished()
                    current = segment.as_py()
                    once[:], again[:] = False, False
                places = _unpacked(packed.as_py())
                twice = np.unpackbits(np.frombuffer(zlib.decompress(repeated.as_py()), np.uint8), count=len(places)).astype(bool)
                again[places[twice | once[places]]] = True
                once[places] = True
        if current is not None:
            yield finished()

    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    segments = np.zeros((SEGMENTS, segment_bits // 8), np.uint8)
    with shuffles_released(spark):
        merged = (rows.mapInArrow(build, "segment int, places binary, again binary")
                  .repartition(min(parts, SEGMENTS), "segment").sortWithinPartitions("segment")
                  .mapInArrow(merge, "segment int, again binary"))
        for row in merged.collect():  # SEGMENTS rows, max_megabytes in all
            segments[row.segment] = np.frombuffer(zlib.decompress(row.again), np.uint8)
    return RepeatFilter(segments, probes)
