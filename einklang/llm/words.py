"""What a word is, for SQL expressions and for the Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_extract_all

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# How much text a task works on at once. Its arrays take some twenty times as much memory.
SLICE_BYTES = 2 * 2**20


def extract_words(text: Column | str) -> Column:
    """The words of a text as an array; none for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


class TokenizedTexts(NamedTuple):
    """The words, tokens or lines of some texts, each distinct one stored once.

    Text ``i`` consists of the ``vocabulary`` entries ``ids[offsets[i]:offsets[i + 1]]``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> TokenizedTexts:
        """The strings of one list per text, without the empty ones."""
        strings = lists.flatten()
        filled = pc.binary_length(strings).to_numpy() > 0
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        encoded = pc.dictionary_encode(strings.filter(filled))
        empty_before = np.searchsorted(np.flatnonzero(~filled), offsets)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets - empty_before
        )

    @property
    def counts(self) -> np.ndarray:
        """How many parts each text has."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each part, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, per_entry: pa.Array | np.ndarray) -> np.ndarray:
        """Per text, the sum over its parts of an integer that is given per vocabulary entry."""
        return np.diff(prefix_sums(np.asarray(per_entry)[self.ids])[self.offsets])

    def expand(self, per_entry: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each part by its entry's list of numbers; return them and the texts' offsets."""
        lists = per_entry.take(self.ids)
        return lists.values.to_numpy(), lists.offsets.to_numpy()[self.offsets]

    def split(self, pattern: str, replacement: str) -> TokenizedTexts:
        """Finer parts: those with punctuation are rewritten by an RE2 pattern and split at blanks."""
        mixed = pc.invert(pc.utf8_is_alnum(self.vocabulary))
        rewritten = pc.replace_substring_regex(
            self.vocabulary.filter(mixed), pattern, replacement
        )
        finer = split_words(pc.replace_with_mask(self.vocabulary, mixed, rewritten))
        return TokenizedTexts(
            finer.vocabulary,
            *self.expand(pa.ListArray.from_arrays(finer.offsets, finer.ids)),
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every pair of text number and vocabulary entry that occurs, and how often it does."""
        pairs, repeats = np.unique(self.owners << 32 | self.ids, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, repeats


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The words of texts that are not null."""
    return TokenizedTexts.of(pc.ascii_split_whitespace(texts))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """The sums of the first 0, 1, ... ``len(values)`` integers."""
    return np.concatenate(([0], np.cumsum(values, dtype=np.int64)))


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in runs of about ``size`` bytes, null as empty. No text is cut."""
    texts = texts.fill_null("")
    starts = prefix_sums(pc.binary_length(texts).to_numpy())[:-1]
    cuts = [0, *(np.flatnonzero(np.diff(starts // size)) + 1), len(texts)]
    for start, stop in pairwise(cuts):
        yield texts[start:stop]
    # Workers outlive their task, and Arrow would keep their peak memory for itself.
    pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str, function: Callable[[pa.Array], pa.Array], kind: str
) -> Column:
    """A column of type ``kind`` that ``function`` computes from bounded runs of the texts."""

    def over_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(run) for run in iter_slices(texts)])

    return arrow_udf(over_slices, kind)(text)
