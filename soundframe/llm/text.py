"""Words of raw text as 64-bit hashes, computed inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

# A task's word cache is emptied at this size, which bounds its memory and changes no result.
CACHE_WORDS = 400_000


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches short enough for texts of any length to be handled at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, in tables that never split the rows of one key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def utf8(column: pa.Array) -> list[bytes]:
    """Texts as bytes; a missing text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def same_form(word: bytes) -> bytes:
    return word


def letters_and_digits(word: bytes) -> bytes:
    """The word in lower case without punctuation; empty if nothing is left."""
    return "".join(filter(str.isalnum, word.decode("utf-8", "replace").lower())).encode()


class WordHashes(dict):
    """Maps a word to the hash of its ``form``, and a word whose form is empty to 0."""

    def __init__(self, form: Callable[[bytes], bytes] = same_form):
        super().__init__()
        self.form = form

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        form = self.form(word)
        value = self[word] = (xxhash.xxh3_64_intdigest(form) | 1) if form else 0
        return value

    def of(self, text: bytes | None) -> np.ndarray:
        """Hashes of the words of ``text``: A-Z lower-cased, split at ASCII white space."""
        words = (text or b"").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values that makes every bit depend on every other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def sequence_hashes(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """For every position p, one hash of the words at p + offset, in order."""
    n = max(0, len(words) - offsets[-1])
    out = np.zeros(n, np.uint64)
    for offset in offsets:
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[offset : offset + n]
    return mixed(out)


def list_array(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    """An Arrow list column with one array in each row."""
    bounds = np.r_[0, np.cumsum([len(a) for a in arrays])].astype(np.int32)
    flat = np.concatenate([np.zeros(0, dtype), *(a.view(dtype) for a in arrays)])
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))
