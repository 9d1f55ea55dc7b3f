"""Text quality classifier: an additive model over language-agnostic signals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from einklang.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from einklang.llm.corpus import MAX_TRAINING_ROWS, sample_labelled_texts
from einklang.llm.hashing import splitmix64
from einklang.llm.words import TokenizedTexts, map_texts, split_words

# RE2 patterns. The fraction of a text's words that match each one is a signal.
_WORD_PATTERNS = {
    "words_with_letter": r"\pL",
    "words_with_digit": r"[0-9]",
    "words_with_symbol": r"[#*$%&|<>{}\[\]=^~_\\]",
    "exclamations": r"[!?]$",
    "clause_ends": r"[.,;:]$",
}
SIGNALS = (
    "words",
    "word_length",
    "short_words",
    "upper_case_words",
    *_WORD_PATTERNS,
    "distinct_words",
    "commonest_word",
    "distinct_triples",
    "words_per_line",
    "distinct_lines",
)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a classifier to predict ``label`` 1. Feature indices in its terms refer to ``SIGNALS``.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``. Features come from the text only.
        labels: DataFrame with ``doc_id`` and ``label``. See :func:`sample_labelled_texts` for which
            rows are valid; if none are, every score is 0.5.
        max_rows: Maximum number of labelled rows. Signals are computed on the executors, so the
            texts are not collected to the driver for fitting.
        boosting: Boosting hyperparameters.
    """
    signals = map_texts("text", _compute_signal_lists, "array<double>").alias("signals")
    sample = sample_labelled_texts(documents, labels, max_rows).select(
        "doc_id", "label", signals
    )
    table = sample.toArrow().sort_by("doc_id")
    features = pc.list_flatten(table["signals"]).to_numpy().reshape(-1, len(SIGNALS))
    return fit_additive_model(features, table["label"].to_numpy(), boosting)


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the predicted probability of label 1, computed over the full text.

    Null is scored as an empty string, whose signals are all 0. Identical texts get identical scores.
    """
    return map_texts(
        text,
        lambda texts: pa.array(model.probability(compute_text_signals(texts))),
        "double",
    )


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``SIGNALS`` per text. All but the first are normalised by word or line count."""
    words = split_words(texts)
    lines = TokenizedTexts.of(pc.split_pattern(texts, "\n"))
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    pattern_masks = {
        name: np.asarray(pc.match_substring_regex(words.vocabulary, pattern))
        for name, pattern in _WORD_PATTERNS.items()
    }
    text_indices, _, frequencies = words.distinct()
    max_repeats = np.zeros(len(texts), frequencies.dtype)
    np.maximum.at(max_repeats, text_indices, frequencies - 1)

    counts = {
        "word_length": words.total(lengths),
        "short_words": words.total((lengths <= 3) & pattern_masks["words_with_letter"]),
        "upper_case_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        **{name: words.total(mask) for name, mask in pattern_masks.items()},
        "distinct_words": np.bincount(text_indices, minlength=len(texts)),
        "commonest_word": max_repeats,
        "distinct_triples": words.counts - _count_repeated_trigrams(words),
    }
    n_lines = np.maximum(lines.counts, 1)
    signals = {
        name: count / np.maximum(words.counts, 1) for name, count in counts.items()
    } | {
        "words": words.counts,
        "words_per_line": words.counts / n_lines,
        "distinct_lines": np.bincount(lines.distinct()[0], minlength=len(texts))
        / n_lines,
    }
    return np.column_stack([signals[name] for name in SIGNALS])


def _count_repeated_trigrams(words: TokenizedTexts) -> np.ndarray:
    """Count the word trigrams in each text that duplicate an earlier one."""
    word_ids = words.ids.astype(np.uint64)
    text_indices = words.owners.astype(np.uint64)
    hashes = splitmix64(splitmix64(word_ids[:-2] << 32 | word_ids[1:-1]) + word_ids[2:])
    index_bits = len(words.counts).bit_length()
    keys = np.sort(
        (hashes << index_bits | text_indices[:-2])[
            text_indices[:-2] == text_indices[2:]
        ]
    )
    repeat_text_indices = keys[1:][keys[1:] == keys[:-1]] % 2**index_bits
    return np.bincount(
        repeat_text_indices.astype(np.int64), minlength=len(words.counts)
    )


def _compute_signal_lists(texts: pa.Array) -> pa.Array:
    signals = pa.FixedSizeListArray.from_arrays(
        compute_text_signals(texts).ravel(), len(SIGNALS)
    )
    return signals.cast(pa.list_(pa.float64()))
