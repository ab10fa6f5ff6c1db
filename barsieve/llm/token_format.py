"""Token store file format, and key lookups that do not require Spark.

A store is a directory containing:

    shard-*.ids     token IDs for a range of documents, in key order, as little-endian unsigned ints
    index-*.mph     n pilots, then n `INDEX_ENTRY_DTYPE` records, for a hash partition of n keys
    documents/      a Parquet table with the location of every document
    manifest.json   the token ID dtype, and the names and sizes of the shards and index partitions

File names are unique per task attempt. The manifest is written last and lists only files from
successful attempts, so a lost executor leaves at most an orphaned file.
"""

import json
import os
import uuid
import zlib
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa

from barsieve.llm import perfect_hash
from barsieve.llm.batches import sizes_to_offsets, find_segment_offsets, splitmix64
from barsieve.sources.archive import resolve_file_system

INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")]
)
LOCATION_FIELDS = ("shard", "offset", "n_tokens")


@dataclass(frozen=True)
class TokenStore:
    """An open token store. ``store[doc_id]`` looks up a document's token IDs in constant time.

    ``shards`` maps each shard to its file name and global token offset. ``index`` maps each index
    partition to its file name and key count. A key's partition is the CRC-32 of its decimal string
    modulo ``index_parts``.
    """

    folder: str
    id_type: str
    index_parts: int
    shards: dict[int, tuple[str, int]]
    index: dict[int, tuple[str, int]]

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open a committed store from a URI or local path."""
        folder = folder if ":/" in folder else f"file:{os.path.abspath(folder)}"
        with _open(folder, "manifest.json") as file:
            manifest = json.loads(file.readall())
        for section in ("shards", "index"):
            manifest[section] = {
                int(key): tuple(entry) for key, entry in manifest[section].items()
            }
        return cls(folder, **manifest)

    def commit(self) -> None:
        """Write the manifest, marking the store as complete."""
        manifest = {
            name: value for name, value in asdict(self).items() if name != "folder"
        }
        with create_file(self.folder, "manifest.json") as file:
            file.write(json.dumps(manifest).encode())

    def __getitem__(self, doc_id: int) -> np.ndarray:
        """Return a document's token IDs using three small reads: pilot, index entry and payload."""
        partition_id = zlib.crc32(str(doc_id).encode()) % self.index_parts
        if partition_id not in self.index:
            raise KeyError(doc_id)
        (filename, n_keys), fingerprint = self.index[
            partition_id
        ], _compute_fingerprints(np.array([doc_id]))
        with _open(self.folder, filename) as file:
            pilot = _read_array(
                file,
                perfect_hash.PILOT_DTYPE,
                perfect_hash.assign_buckets(fingerprint, n_keys)[0],
                1,
            )
            slot = perfect_hash.slots(fingerprint, pilot, n_keys)[0]
            entry = _read_array(
                file,
                INDEX_ENTRY_DTYPE,
                slot,
                1,
                after=n_keys * perfect_hash.PILOT_DTYPE.itemsize,
            )
        if entry["fingerprint"] != fingerprint:
            raise KeyError(doc_id)
        return self.read_ids(entry["shard"][0], entry["offset"], entry["n_tokens"])

    def look_up(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` in one index partition, returning the keys found and their entries."""
        if partition_id not in self.index:
            return keys[:0], np.zeros(0, INDEX_ENTRY_DTYPE)
        (filename, n_keys), fingerprints = self.index[
            partition_id
        ], _compute_fingerprints(keys)
        with _open(self.folder, filename) as file:
            pilots = _read_array(file, perfect_hash.PILOT_DTYPE, 0, n_keys)
            entries = _read_array(
                file, INDEX_ENTRY_DTYPE, 0, n_keys, after=pilots.nbytes
            )[_compute_slots(fingerprints, pilots)]
        found = entries["fingerprint"] == fingerprints
        return keys[found], entries[found]

    def read_ids(
        self, shard: int, offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Read and concatenate token ranges from a shard, coalescing adjacent ranges into one read."""
        output_offsets = sizes_to_offsets(sizes)
        dtype = np.dtype(self.id_type)
        boundaries = find_segment_offsets(offsets - output_offsets[:-1])
        read_ranges = zip(
            offsets[boundaries[:-1]], np.diff(output_offsets[boundaries]), strict=True
        )
        with _open(self.folder, self.shards[shard][0]) as file:
            return np.concatenate(
                [_read_array(file, dtype, start, size) for start, size in read_ranges]
            )


def write_index_part(folder: str, partition_id: int, locations: pa.Table) -> str:
    """Write a perfect hash table from ``doc_id`` to `LOCATION_FIELDS` and return its file name.

    The ``doc_id`` values must be unique.
    """
    fingerprints = _compute_fingerprints(locations["doc_id"].to_numpy())
    pilots = perfect_hash.find_pilots(fingerprints)
    entries = np.zeros(len(fingerprints), INDEX_ENTRY_DTYPE)
    slots = _compute_slots(fingerprints, pilots)
    entries["fingerprint"][slots] = fingerprints
    for column in LOCATION_FIELDS:
        entries[column][slots] = locations[column].to_numpy()
    filename = make_attempt_filename("index", partition_id, "mph")
    with create_file(folder, filename) as file:
        file.write(pilots.tobytes() + entries.tobytes())
    return filename


def make_attempt_filename(prefix: str, partition_id: int, extension: str) -> str:
    """Generate a file name that is unique across attempts of the same task."""
    return f"{prefix}-{partition_id:06}-{uuid.uuid4().hex[:12]}.{extension}"


def create_file(folder: str, filename: str) -> pa.NativeFile:
    """Open a new file for writing in the store at the URI ``folder``."""
    fs, root = resolve_file_system(folder)
    return fs.open_output_stream(f"{root}/{filename}", compression=None)


def _open(folder: str, filename: str) -> pa.NativeFile:
    fs, root = resolve_file_system(folder)
    return fs.open_input_file(f"{root}/{filename}")


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, size: int, after: int = 0
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(size * dtype.itemsize, after + start * dtype.itemsize), dtype
    )


def _compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Hash keys to collision-free fingerprints, so lookups never return false positives."""
    return splitmix64(keys.astype(np.int64).view(np.uint64))


def _compute_slots(fingerprints: np.ndarray, pilots: np.ndarray) -> np.ndarray:
    return perfect_hash.slots(
        fingerprints,
        pilots[perfect_hash.assign_buckets(fingerprints, len(pilots))],
        len(pilots),
    )
