"""Token ids of many texts, computed inside a task."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from einklang.llm.words import iter_slices, split_words

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 256
# Latin-1 letters only: normalising some others, such as İ, leaves a sign that joins the punctuation.
_LETTER_AND_MARK = "([A-Za-zÀ-ÖØ-öø-ÿ])([.,])"
_ID_LISTS = pa.list_(pa.uint32())
_PROBE = " One  two\tthree...\n\nfour,\r\n5 's\x0b.\x0c"


class Encoder:
    """A ``tokenizers`` tokenizer that adds no special tokens.

    Args:
        definition: The content of the tokenizer's JSON file.
        by_word: Encode each distinct word once and reuse its ids, which is several times as fast.
            That is right only for a tokenizer that drops white space and starts anew after it, and
            between a Latin letter and a full stop or comma.
    """

    def __init__(self, definition: str, by_word: bool):
        # A task has one core, so the tokenizer's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._forget()

        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    number
                    for token, number in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        if next(self.encode(pa.array([_PROBE]))).tolist() != self._ids(_PROBE):
            raise ValueError(
                "this tokenizer keeps white space and cannot encode word by word"
            )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; none for null."""
        for run in iter_slices(texts):
            if self._by_word:
                words = split_words(run).split(_LETTER_AND_MARK, r"\1 \2")
                ids, offsets = words.expand(
                    self._ids_of_words(words.vocabulary.cast(pa.string()))
                )
                yield from np.split(ids, offsets)[1:-1]
            else:
                yield from (
                    np.array(self._ids(text), np.uint32) for text in run.to_pylist()
                )

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array([], _ID_LISTS)

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        wanted_at = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[wanted_at[wanted_at >= 0]] = np.flatnonzero(wanted_at >= 0)

        letters_only = np.asarray(pc.utf8_is_alpha(words))
        plain, mixed = (
            np.flatnonzero((places < 0) & kind)
            for kind in (letters_only, ~letters_only)
        )
        new = np.concatenate([plain, mixed])
        places[new] = len(self._words) + np.arange(len(new))
        calls = np.split(plain, range(_WORDS_PER_CALL, len(plain), _WORDS_PER_CALL))
        encoded = [
            self._encode_together(words.take(call).to_pylist()) for call in calls
        ]
        encoded.append(self._encode_apart(words.take(mixed).to_pylist()))
        self._words = pa.concat_arrays([self._words, words.take(new)])
        self._word_ids = pa.concat_arrays([self._word_ids, *encoded])
        return self._word_ids.take(places)

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode words as one string, at half the cost, if the ids show where each of them ends."""
        ids = np.array(self._ids(" ".join(words)), np.uint32)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):
            return self._encode_apart(words)
        return pa.ListArray.from_arrays(np.append(0, ends), ids)

    def _encode_apart(self, words: list[str]) -> pa.ListArray:
        return pa.array(map(self._ids, words), _ID_LISTS)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
