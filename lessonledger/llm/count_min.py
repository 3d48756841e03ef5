"""A distributed count-min sketch that scales with the corpus and is never collected in full.

Based on Cormode and Muthukrishnan, "An Improved Data Stream Summary" (2005). A key's hash maps to a
shard and an address within it, and the address maps to one counter in each row of that shard. Each
block emits a sparse sketch of addresses and their counts. Each shard sums the block sketches and
returns to every block the estimates for its addresses.

Estimates are quantized to one-byte levels, ``ceil(4 * log2(count))``. Each sender caps a key's
count at 255, and all blocks receive the same level for that key. Hash collisions can overestimate
a level, but level 0 guarantees that a key occurs exactly once.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lessonledger.llm.arrays import mix64
from lessonledger.llm.blocks import DocumentBlocks
from lessonledger.llm.exchange import Exchange, MergedRequests, ShardRequests

_DEPTH = 3
_COUNTERS_PER_ENTRY = 3
# A shard receives about as many keys as a block sends: roughly one per six bytes of text.
_ADDRESSES_PER_BLOCK_BYTE = 12
_LINE_SIZE = 1 << 16
_MAX_COUNT_PER_SENDER = 255


class CountMinSketch(Exchange):
    """Layout of a sharded count-min sketch, with one shard per block of ``block_bytes``."""

    # The high 16 bits of sorted addresses repeat, so they compress well as a separate field.
    fields = {"lines": np.uint16, "slots": np.uint16, "counts": np.uint8}
    answer_type = np.uint8

    def __init__(self, shards: int, block_bytes: int):
        super().__init__(shards, block_bytes)
        self._addresses = min(
            block_bytes * _ADDRESSES_PER_BLOCK_BYTE, _LINE_SIZE * _LINE_SIZE
        )
        self._keys_per_address = 2**64 // (shards * self._addresses) + 1

    def block_sketch(self, docs: pa.Table, keys: np.ndarray) -> pa.Table:
        """Build a sparse sketch of one block's 64-bit keys, encoded as shard requests."""
        global_addresses, counts = np.unique(
            keys // self._keys_per_address, return_counts=True
        )
        return self.ask(docs, self._entries(global_addresses, counts))

    def levels(self, keys: np.ndarray, estimates: pa.Table) -> np.ndarray:
        """Look up the level of each of a block's keys in the shard responses."""
        _, inverse = np.unique(keys // self._keys_per_address, return_inverse=True)
        return self.read(estimates)[inverse]

    def merge(self, requests: ShardRequests) -> MergedRequests:
        """Sum sparse sketches. Entries with the same address receive the same response."""
        global_addresses = requests["shards"].astype(
            np.uint64
        ) * self._addresses + _addresses(requests)
        global_addresses, inverse = np.unique(global_addresses, return_inverse=True)
        counts = np.bincount(inverse, requests["counts"])
        return self._entries(global_addresses, counts), lambda levels: levels[inverse]

    def settle(self, requests: ShardRequests) -> np.ndarray:
        """Populate the shard's counters and compute each entry's level from its minimum counter."""
        counts = requests["counts"]
        hashes = _addresses(requests)
        width = _COUNTERS_PER_ENTRY * len(counts)
        estimates = np.full(len(counts), np.inf)
        for _ in range(_DEPTH):
            hashes = mix64(hashes + 1)
            buckets = ((hashes >> 32) * width >> 32).view(np.int64)
            np.minimum(
                estimates, np.bincount(buckets, counts, width)[buckets], out=estimates
            )
        return np.ceil(4 * np.log2(estimates)).astype(np.uint8)

    def _entries(
        self, global_addresses: np.ndarray, counts: np.ndarray
    ) -> ShardRequests:
        shards, addresses = np.divmod(global_addresses, self._addresses)
        return {
            "shards": shards,
            "lines": (addresses // _LINE_SIZE).astype(np.uint16),
            "slots": addresses.astype(np.uint16),
            "counts": np.minimum(counts, _MAX_COUNT_PER_SENDER).astype(np.uint8),
        }


def estimate_counts(
    blocks: DocumentBlocks,
    sketch: CountMinSketch,
    extract_keys: Callable[[pa.Table], np.ndarray],
) -> DataFrame:
    """Sketch each block's keys, merge the sketches and return the estimates for each block."""
    sketches = blocks.map(
        lambda docs: sketch.block_sketch(docs, extract_keys(docs)), sketch.schema
    )
    return sketch.answer(sketches)


def _addresses(entries: ShardRequests) -> np.ndarray:
    return entries["lines"].astype(np.uint64) * _LINE_SIZE + entries["slots"]
