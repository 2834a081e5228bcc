"""Minimal perfect hashing by hash and displace: maps n distinct keys one-to-one onto the slots 0 to n - 1.

Keys are hashed into buckets of average size two, and only one 32-bit pilot is stored per bucket. A non-negative pilot
is the seed that hashes the bucket's keys to free slots; a negative pilot directly encodes the slot of a singleton
bucket's key. A lookup therefore reads one pilot regardless of the number of keys. Unknown keys map to arbitrary slots.
"""

import numpy as np

from footfall.llm.arrays import bounds, splitmix64

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and hence pilots, for ``n_keys`` keys."""
    return n_keys // 2 + 1


def compute_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket index, which is also the index of its pilot."""
    return (splitmix64(keys) % np.uint64(bucket_count(n_keys))).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given the pilot of its bucket."""
    hashed_slots = (
        splitmix64(splitmix64(keys) ^ splitmix64(pilots + 1)) % np.uint64(n_keys)
    ).astype(np.int64)
    return np.where(pilots < 0, ~pilots, hashed_slots)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilots for distinct integer keys. Buckets are placed largest first, vectorised over each bucket size."""
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("The keys of a perfect hash function must be distinct.")
    buckets = compute_buckets(keys, n_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    keys_by_bucket = keys[np.argsort(buckets)]
    offsets = bounds(sizes)
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            slots = compute_slots(
                keys_by_bucket[offsets[pending, None] + np.arange(size)],
                pilots[pending, None],
                n_keys,
            )
            can_place = ~occupied[slots].any(axis=1)
            _, inverse, slot_counts = np.unique(
                slots[can_place], return_inverse=True, return_counts=True
            )
            can_place[can_place] = (slot_counts[inverse].reshape(-1, size) == 1).all(
                axis=1
            )
            occupied[slots[can_place]] = True
            pending = pending[~can_place]
            pilots[pending] += 1
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
