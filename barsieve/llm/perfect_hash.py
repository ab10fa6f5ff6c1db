"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

n distinct 64-bit fingerprints are assigned to n buckets. Each bucket stores a pilot: either a seed
that hashes its fingerprints to free slots or, for a singleton bucket, the bitwise complement of a
remaining free slot.
"""

from itertools import count

import numpy as np

from barsieve.llm.batches import splitmix64

PILOT_DTYPE = np.dtype("<i4")


def assign_buckets(fingerprints: np.ndarray, size: int) -> np.ndarray:
    """Return each fingerprint's bucket, which is its index into the pilot table."""
    return (fingerprints % np.uint64(size)).astype(np.int64)


def slots(fingerprints: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    """Return the slot of each fingerprint, given the pilot of its bucket."""
    seeded_hashes = splitmix64(fingerprints ^ splitmix64(pilots.astype(np.uint64)))
    return np.where(pilots < 0, ~pilots, assign_buckets(seeded_hashes, size))


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find pilots that map n distinct fingerprints to slots 0 to n - 1 without collisions."""
    size = len(fingerprints)
    if len(np.unique(fingerprints)) < size:
        raise ValueError("fingerprints must differ")
    bucket_ids = assign_buckets(fingerprints, size)
    bucket_sizes = np.bincount(bucket_ids, minlength=size)
    pilots = np.zeros(size, PILOT_DTYPE)
    occupied = np.zeros(size, bool)

    # Place the largest buckets first, while most slots are free. Each seed is tried on all
    # pending buckets of the same size at once.
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes[bucket_ids] == bucket_size)
        seeds = count(1)
        while len(pending):
            pilots[bucket_ids[pending]] = next(seeds)
            candidate_slots = slots(
                fingerprints[pending], pilots[bucket_ids[pending]], size
            )
            is_collision = np.ones(len(candidate_slots), bool)
            is_collision[np.unique(candidate_slots, return_index=True)[1]] = False
            failed = np.isin(
                bucket_ids[pending],
                bucket_ids[pending[is_collision | occupied[candidate_slots]]],
            )
            occupied[candidate_slots[~failed]] = True
            pending = pending[failed]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
