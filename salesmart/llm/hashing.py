"""Hashes of all tokens in a batch of texts, computed on whole arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Multiplier of the polynomial hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
BYTES_PER_CHUNK = 1 << 20

WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about a megabyte: first index, bytes, and n + 1 offsets into them.

    Null texts are empty. A longer text is a run of its own.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BYTES_PER_CHUNK, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class TokenHasher:
    """Splits bytes into tokens and hashes each from its bytes alone.

    ``kinds`` gives each byte value a kind; a token is a longest run of one
    kind, and bytes of kind 0 separate tokens.
    """

    def __init__(self, kinds: np.ndarray):
        self.kinds = kinds.astype(np.uint8)
        self.values = mix(np.arange(1, 257, dtype=np.uint64))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reserve(self, size: int) -> None:
        if len(self.powers) < size:
            for name, base in (("powers", BASE), ("inverses", INVERSE)):
                factors = np.full(max(size, BYTES_PER_CHUNK), base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all tokens in order, and the n + 1 offsets of each text's tokens in them."""
        self._reserve(len(data) + 1)
        kinds = self.kinds[data]
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = kinds[1:] != kinds[:-1]
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        token = kinds[edges[:-1]] > 0
        starts, ends = edges[:-1][token], edges[1:][token]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.inverses[starts])
        return hashes, np.searchsorted(starts, offsets)
