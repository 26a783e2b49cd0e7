"""Shingle sets, their parity sketches, and the similarity join within one bounded tile of sets.

Each shingle's hash flips one bit of a sketch. Shingles shared by two sets cancel out, so the Hamming distance between
two sketches is at most d, the size of the sets' symmetric difference, which is bounded by the similarity threshold.
If both sketches are split into the same blocks, at most d blocks differ, so at least one of any d + 1 blocks matches.

The sketch used for the join has one bit per hash value, and each block's join key is the XOR of the hashes in it.
The Hamming distance is computed on the same sketch, folded to a few bits per shingle.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from aeroledger.llm.batches import (
    BatchTransform,
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from aeroledger.llm.words import Words, chain, mix64, sliding_reduce

# The low bits of a block key hold the index of its size band.
BAND_MASK = 63
# Sketches in the lowest band have 2 ** _FIRST_BLOCK_BITS blocks, and the count doubles with each band.
_FIRST_BLOCK_BITS = 5


class Sketcher:
    """Computes size bands and parity sketches for a given Jaccard similarity threshold."""

    def __init__(self, shingle_words: int, threshold: float) -> None:
        if shingle_words < 1 or not 0.01 <= threshold <= 1:
            raise ValueError(
                "shingle_words must be positive and threshold must lie between 0.01 and 1"
            )
        self.shingle_words = shingle_words
        self.shared, self.whole = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        # Use a third more blocks than the pigeonhole principle requires, so a set can skip its most frequent blocks.
        shingles_per_block = (
            0.75 * self.shared / max(self.whole - self.shared, self.whole / 100)
        )
        self._band_limits = shingles_per_block * 2.0 ** np.arange(_FIRST_BLOCK_BITS, 48)

    def is_similar(self, overlap, size, other_size):
        """Return whether two sets sharing `overlap` shingles meet the threshold. Accepts numbers or columns."""
        return self.whole * overlap >= self.shared * (size + other_size - overlap)

    def may_share_partner(self, overlap, size, other_size):
        """Return whether a third set could be similar to both sets, by the triangle inequality on Jaccard distance."""
        return self.whole * overlap >= (2 * self.shared - self.whole) * (
            size + other_size - overlap
        )

    def shingling(self) -> BatchTransform:
        """Return a transform from `text` to sorted `shingles`, their `digest`, `size`, `slack` (d) and `bands` count."""
        fields = {
            "shingles": "array<long>",
            "digest": "binary",
            "size": "long",
            "slack": "long",
            "bands": "long",
        }
        return BatchTransform("text", fields, self._shingle_sets)

    def blocking(self) -> BatchTransform:
        """Return a transform from `shingles` to the keys of the non-empty sketch `blocks` in each of a set's bands."""
        return BatchTransform("shingles", {"blocks": "array<long>"}, self._block_keys)

    def link_tile(self, tile: pa.Table, count_links: bool) -> pa.Table:
        """Return verified edges (`src`, `dst`) that form a spanning forest of the similar pairs in a tile.

        A candidate pair is an `is_left` set and an `is_right` set that share one of their `probes`. A pair that is
        already connected adds no edge, so there are fewer edges than sets, and is verified only if `count_links` is
        set. In that case each matched set also gets a self-edge whose `partners` is the total `copies` of its matches.
        A pair may appear in several tiles, and is counted only in the tile that probes the smallest key common to
        both sets' `all_probes`.
        """
        shingles, offsets = flatten_lists(tile["shingles"].combine_chunks())
        probes, probe_offsets = flatten_lists(tile["probes"].combine_chunks())
        is_left = tile["is_left"].to_numpy()
        is_pending = tile["is_right"].to_numpy().copy()
        sets = np.split(shingles, offsets[1:-1])
        sizes = np.diff(offsets)
        sketches = build_folded_sketches(shingles, offsets)
        _, bucket_ids, bucket_sizes = np.unique(
            probes, return_inverse=True, return_counts=True
        )
        bucket_members = offsets_to_parent_indices(probe_offsets)[
            np.argsort(bucket_ids)
        ]
        bucket_starts = lengths_to_offsets(bucket_sizes)

        component_ids, edges = np.arange(len(sets)), []
        copies = tile["copies"].to_numpy()
        match_counts = np.zeros(len(sets), np.int64)
        for left in np.flatnonzero(is_left):
            is_pending[left] = False
            probe_slice = slice(probe_offsets[left], probe_offsets[left + 1])
            left_probes = probes[probe_slice]
            left_buckets = bucket_ids[probe_slice]
            shares_probe = np.zeros(len(sets), bool)
            shares_probe[
                bucket_members[
                    concat_ranges(
                        bucket_starts[left_buckets], bucket_sizes[left_buckets]
                    )
                ]
            ] = True
            candidates = np.flatnonzero(
                shares_probe
                & is_pending
                & (count_links | (component_ids != component_ids[left]))
            )
            hamming_distance = np.bitwise_count(
                sketches[candidates] ^ sketches[left]
            ).sum(axis=1, dtype=np.int64)
            max_overlap = (
                sizes[left]
                + sizes[candidates]
                - np.maximum(hamming_distance, abs(sizes[left] - sizes[candidates]))
            ) // 2
            for right in candidates[
                self.is_similar(max_overlap, sizes[left], sizes[candidates])
            ]:
                is_disconnected = component_ids[right] != component_ids[left]
                if not (is_disconnected or count_links):
                    continue
                overlap = len(
                    np.intersect1d(sets[left], sets[right], assume_unique=True)
                )
                if self.is_similar(overlap, sizes[left], sizes[right]):
                    if (
                        count_links
                        and _min_common_probe(tile, left, right) in left_probes
                    ):
                        match_counts[[left, right]] += copies[[right, left]]
                    if is_disconnected:
                        component_ids[component_ids == component_ids[right]] = (
                            component_ids[left]
                        )
                        edges.append((left, right, 0))
        if count_links:
            edges += [
                (row, row, match_counts[row]) for row in np.flatnonzero(match_counts)
            ]
        src, dst, counts = np.array(edges, np.int64).reshape(-1, 3).T
        return pa.table(
            {
                "src": tile["digest"].take(src),
                "dst": tile["digest"].take(dst),
                "partners": counts,
            }
        )

    def _slack(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between each set and any similar set."""
        return sizes * (self.whole - self.shared) // self.shared

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's first band and band count. Two sets are compared in the first band of the larger one."""
        first, last = (
            np.searchsorted(self._band_limits, size)
            for size in (sizes, sizes * self.whole // self.shared)
        )
        return first, np.where(sizes > 0, last - first + 1, 0)

    def _shingle_sets(self, texts: pa.Array) -> list[pa.Array]:
        words = Words(pc.ascii_lower(texts))
        width = self.shingle_words
        word_hashes = words.hashes()
        shingle_hashes = sliding_reduce(word_hashes, width, chain)
        sets = []
        for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
            if end - start < width:
                sets.append(
                    mix64(
                        sliding_reduce(word_hashes[start:end], end - start, chain)
                        + np.uint64(end - start)
                    )
                )
            else:
                sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
                sets.append(
                    np.concatenate(
                        [
                            sorted_hashes[:1],
                            sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                        ]
                    )
                )
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        digests = pa.array(
            [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in sets
            ],
            pa.binary(),
        )
        shingles = to_list_array(
            np.concatenate(sets).view(np.int64), lengths_to_offsets(sizes)
        )
        return [
            shingles,
            digests,
            *map(pa.array, (sizes, self._slack(sizes), self._bands(sizes)[1])),
        ]

    def _block_keys(self, sets: pa.Array) -> list[pa.Array]:
        shingles, offsets = flatten_lists(sets)
        first_band, band_count = self._bands(np.diff(offsets))
        sketch_offsets = lengths_to_offsets(band_count)
        set_indices = offsets_to_parent_indices(sketch_offsets)
        bands = concat_ranges(first_band, band_count)
        sizes = np.diff(offsets)[set_indices]
        hashes = shingles[concat_ranges(offsets[set_indices], sizes)]
        hash_offsets = lengths_to_offsets(sizes)

        # The high bits of a hash are its block id, so the shingles of a block are contiguous in a sorted set.
        block_ids = hashes >> np.repeat(64 - _FIRST_BLOCK_BITS - bands, sizes)
        is_block_start = block_ids != np.roll(block_ids, 1)
        is_block_start[hash_offsets[:-1]] = True
        block_starts = np.flatnonzero(is_block_start)
        key_offsets = np.searchsorted(block_starts, hash_offsets)
        block_counts = np.diff(key_offsets)
        keys = np.bitwise_xor.reduceat(hashes, block_starts) & ~BAND_MASK | np.repeat(
            bands, block_counts
        )

        # Two sets with at most d non-empty blocks each might match only on empty blocks, so add a shared sentinel key.
        is_sparse = block_counts <= self._slack(sizes)
        keys = np.insert(keys, key_offsets[1:][is_sparse], bands[is_sparse])
        return [
            to_list_array(
                keys, lengths_to_offsets(block_counts + is_sparse)[sketch_offsets]
            )
        ]


def build_folded_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of 64-bit words per set, sized to about four bits per shingle of an average set."""
    num_sets = len(offsets) - 1
    sketches = np.zeros((num_sets, len(shingles) // (16 * num_sets) + 1), np.uint64)
    bits = np.uint64(1) << (shingles & 63).view(np.uint64)
    np.bitwise_xor.at(
        sketches,
        (offsets_to_parent_indices(offsets), (shingles >> 6) % sketches.shape[1]),
        bits,
    )
    return sketches


def _min_common_probe(tile: pa.Table, left: int, right: int) -> int:
    return np.intersect1d(
        *(tile["all_probes"][row].values.to_numpy() for row in (left, right))
    )[0]
