"""Document fingerprinting using content-defined chunking with normalised gear-hash boundaries (Xia et al., 2016).

A chunk ends where the rolling hash falls below a threshold, so boundaries are shift-resistant: an edit changes only the
chunks it touches, even if the offsets of the others move. A fingerprint is the set of a text's chunk digests, each
packed with its chunk length. No shuffle is required.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    coalesce,
    lit,
    size,
    try_divide,
)
from xxhash import xxh3_64_intdigest

from shelfrank.llm.texts import map_texts, utf8

# The gear hash shifts one bit per byte, so its bit width is also its window size in bytes.
GEAR_BITS = 16
GEAR = np.array(
    [xxh3_64_intdigest(bytes([byte])) % 2**GEAR_BITS for byte in range(256)], np.uint16
)
# Boundary probability is divided by this factor before usual_size and multiplied by it after, reducing size variance.
NORMALISATION = 2
# Each fingerprint element stores the chunk length in the low 16 bits and the digest in the high 48.
LENGTH_MASK = 0xFFFF


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes. Smaller chunks detect shorter shared passages but produce larger fingerprints."""

    min_size: int = 16
    usual_size: int = 64
    max_size: int = 256

    def __post_init__(self):
        if (
            not GEAR_BITS
            <= self.min_size
            < self.usual_size
            <= self.max_size
            <= LENGTH_MASK
        ):
            raise ValueError(
                f"sizes must be {GEAR_BITS} <= min_size < usual_size <= max_size <= {LENGTH_MASK}"
            )

    def boundaries(self, data: bytes) -> list[int]:
        """Return 0 followed by each chunk's end offset. Only the last chunk may be shorter than ``min_size``."""
        hashes = _compute_gear_hashes(data)
        threshold = 2**GEAR_BITS // (self.usual_size - self.min_size)
        strict = (hashes < threshold // NORMALISATION).tobytes()
        loose = (hashes < threshold * NORMALISATION).tobytes()
        offsets = [0]
        while (start := offsets[-1]) < len(data):
            offsets.append(
                strict.find(1, start + self.min_size - 1, start + self.usual_size) + 1
                or loose.find(1, start + self.usual_size, start + self.max_size) + 1
                or min(start + self.max_size, len(data))
            )
        return offsets

    def fingerprint(self, data: bytes) -> np.ndarray:
        """Return the sorted, distinct chunk digests, with each chunk's length packed into the low bits."""
        offsets = self.boundaries(data)
        digests = np.array(
            [xxh3_64_intdigest(data[start:end]) for start, end in pairwise(offsets)],
            np.uint64,
        )
        return np.unique(digests.view(np.int64) & ~LENGTH_MASK | np.diff(offsets))


def chunk_fingerprint(
    text: Column | str = "text", config: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return the fingerprint of the full text as a sorted bigint array, which is empty for null or empty text."""
    return map_texts(config.fingerprint, utf8(text), "array<bigint>")


def with_fingerprints(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``.

    Null and empty texts get an empty fingerprint, and long texts are not truncated. Identical texts and duplicate rows
    get the same fingerprint. An existing ``fingerprint`` column is overwritten and all other columns are preserved.
    Empty input produces empty output.
    """
    return docs.withColumn("fingerprint", chunk_fingerprint("text", config))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the byte-weighted fraction (0 to 1) of the distinct chunks in ``query`` that also occur in ``reference``.

    An empty fingerprint is contained only in another empty fingerprint, so an empty text does not match every text.
    """
    ratio = try_divide(
        _chunk_bytes(array_intersect(query, reference)), _chunk_bytes(query)
    )
    return coalesce(ratio, (size(reference) == size(query)).cast("double"))


def _chunk_bytes(fingerprint: Column | str) -> Column:
    return aggregate(
        fingerprint,
        lit(0).cast("long"),
        lambda acc, chunk: acc + chunk.bitwiseAND(LENGTH_MASK),
    )


def _compute_gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = 2 * hash + GEAR[byte]`` at every offset, vectorised by doubling the window on each pass."""
    hashes = GEAR.take(np.frombuffer(data, np.uint8))
    window_size = 1
    while window_size < GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes
