"""Array helpers for the code that runs inside tasks, one Arrow batch at a time."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterable[pa.RecordBatch]

MAX_SLICE_BYTES = 4 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def spans(weights: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut entries into consecutive ranges that weigh at most ``most`` plus their last entry."""
    before = sizes_to_offsets(weights)[:-1]
    return pairwise(
        [*np.flatnonzero(np.diff(before // most, prepend=-1)).tolist(), len(weights)]
    )


def rebatch_by_text_size(
    batches: Batches, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recut batches by the size of their ``text``, which bounds a task's working memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in spans(sizes, max_bytes):
            yield batch.slice(start, stop - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Give the place where each of some adjoining ranges starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Chain the ranges of integers that have these starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


class Ragged(NamedTuple):
    """Lists of numbers, stored as one array and the offsets that divide it."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
        return Ragged(
            values,
            sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The number of the list that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def row(self, number: int) -> np.ndarray:
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def take(self, numbers: np.ndarray) -> "Ragged":
        starts = self.offsets.take(numbers)
        sizes = self.offsets[1:].take(numbers) - starts
        return Ragged(
            self.values.take(concat_ranges(starts, sizes)), sizes_to_offsets(sizes)
        )

    def keep(self, wanted: np.ndarray) -> "Ragged":
        """Drop the values that are not wanted; every list stays, if only as an empty one."""
        return Ragged(self.values[wanted], sizes_to_offsets(wanted)[self.offsets])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


class Words(NamedTuple):
    """Texts as lists of places in a table of their distinct words.

    Anything that depends on the word alone is then worked out once per distinct word.
    """

    distinct: pa.Array
    places: Ragged

    @staticmethod
    def of(texts: pa.Array) -> "Words":
        """Split at ASCII white space. A null text has no words."""
        lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        words = lists.flatten()
        coded = words.dictionary_encode()
        places = Ragged(coded.indices.to_numpy(), lists.offsets.to_numpy())
        return Words(
            coded.dictionary, places.keep(pc.binary_length(words).to_numpy() > 0)
        )

    def replaced(self, values: np.ndarray) -> Ragged:
        """Replace each word by the value given for it."""
        return Ragged(values[self.places.values], self.places.offsets)

    def expanded(self, lists: pa.ListArray) -> Ragged:
        """Replace each word by all the values in the list given for it."""
        by_word = Ragged.of(lists.take(self.places.values))
        return Ragged(by_word.values, by_word.offsets[self.places.offsets])


class WordCache:
    """Remembers a costly function of words across batches, up to a number of bytes."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 48 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute([])

    def __call__(self, distinct: pa.Array) -> pa.Array:
        found = pc.index_in(self._words, value_set=distinct)
        places = np.full(len(distinct), -1)
        places[found.drop_null().to_numpy()] = pc.indices_nonzero(
            found.is_valid()
        ).to_numpy()
        new = distinct.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(new))
        values = pa.concat_arrays([self._values, self._compute(to_string_list(new))])
        if self._words.nbytes + new.nbytes + values.nbytes <= self._max_bytes:
            self._words, self._values = pa.concat_arrays([self._words, new]), values
        return values.take(places)


def to_string_list(array: pa.Array) -> list:
    """Convert strings or bytes to Python objects, several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def hash_strings(array: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits."""
    encoded = to_string_list(array.cast(pa.binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread each bit of unsigned 64-bit numbers over all others, as SplitMix64 does."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every run of ``width`` consecutive word hashes."""
    count = max(len(words) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for shift in range(width):
        hashes *= _ODD_MULTIPLIER
        hashes += words[shift : shift + count]
    return mix64(hashes)
