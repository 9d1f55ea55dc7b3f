"""Document-level toxicity scoring based on the clauses matched by the finite-state grammar.

The grammar works without training. Labels improve it in two ways: they add insult stems missing from the
built-in lexicon, and they calibrate how much clause weight makes a document toxic.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    lit,
    struct,
    substring,
)

from einklang.llm.additive_model import logistic
from einklang.llm.corpus import MAX_TRAINING_ROWS, sample_labelled_texts
from einklang.llm.toxic_grammar import (
    Clause,
    Grammar,
    TokenClass,
    match_longest_stem,
    tokenize,
)
from einklang.llm.words import TokenizedTexts, map_texts, prefix_sums, iter_slices
from einklang.storage.scratch import materialize

# Size, in tokens, of the sliding window over which clause weights are summed into a passage weight.
PASSAGE_TOKENS = 200
# Number of candidate stems matched in one pass over the labelled texts.
STEMS_PER_PASS = 2_000
_STEM_LETTERS = range(4, 9)
# Minimum ratio of a stem's frequency in toxic documents to its frequency in clean ones.
_MIN_LIFT = 10
# Minimum gain for a stem: equivalent to one hit in each of four toxic documents that have no other hits.
_MIN_GAIN = 4 * np.log(2)
# Prior log-odds coefficient for each feature. One isolated insult does not make a document toxic, but two
# in a passage or a targeted one do, regardless of document length.
_PRIOR = (-7.3, 4.0, 4.0, 0.0)
_PRIOR_STRENGTH = (0.5, 0.5, 0.5, 20.0)


class ToxicityModel(NamedTuple):
    """A grammar and the logistic regression coefficients for the features derived from it."""

    grammar: Grammar = Grammar()
    coefficients: Sequence[float] = _PRIOR

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``score`` and ``clauses`` of each text. Texts must not be null."""
        tokens = tokenize(texts)
        clauses = list(self.grammar.clauses(tokens))
        scores = logistic(
            _extract_features(tokens, clauses) @ np.array(self.coefficients)
        )
        return pa.StructArray.from_arrays(
            [scores, _format_clauses(tokens, clauses)], ["score", "clauses"]
        )


def toxicity(text: Column | str, model: ToxicityModel = ToxicityModel()) -> Column:
    """Return a struct column with the text's toxicity probability (``score``) and its matched ``clauses``.

    Each clause has a lowercase ``wording``, with ¶ for newlines, and a ``weight``. Null is treated as
    an empty string, which has no clauses and a low score. Identical texts get identical results.
    """
    return_type = (
        "struct<score double, clauses array<struct<wording string, weight double>>>"
    )
    return map_texts(text, model.assess, return_type)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    stems_per_pass: int = STEMS_PER_PASS,
) -> ToxicityModel:
    """Extend the lexicon and calibrate the score on labelled documents. Duplicate texts count once.

    Args:
        documents: ``doc_id`` and ``text``. Only the text is used for training.
        labels: ``doc_id`` and ``label`` (1 for toxic). See :func:`sample_labelled_texts` for which rows
            are usable. If they do not include both classes, the default model is returned.
        max_rows: Maximum number of labelled rows. Their texts are never collected to the driver.
        stems_per_pass: Number of candidate stems evaluated per pass. Every candidate is evaluated,
            and this value does not affect the fitted model.
    """
    labelled = sample_labelled_texts(documents, labels, max_rows)
    sample = materialize(
        labelled.groupBy("label", "text").agg(F.min("doc_id").alias("doc_id")),
        "labelled",
    )
    class_counts = dict(sample.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel()
    clean_penalty = max(1.0, _MIN_LIFT * class_counts[1] / class_counts[0])

    grammar = Grammar()
    for candidates in _generate_candidate_stems(sample, clean_penalty, stems_per_pass):
        is_toxic, hits = _collect_features(
            sample, partial(_stem_hits, grammar, candidates), "array<int>"
        )
        selected = _select_stems(
            candidates, hits, np.where(is_toxic, 1.0, -clean_penalty)
        )
        grammar = Grammar([*grammar.insult_stems, *selected])

    is_toxic, features = _collect_features(
        sample, partial(_extract_feature_lists, grammar), "array<double>"
    )
    return ToxicityModel(
        grammar,
        _calibrate(features.flatten().to_numpy().reshape(len(is_toxic), -1), is_toxic),
    )


def _extract_features(tokens: TokenizedTexts, clauses: list[Clause]) -> np.ndarray:
    """Return per-text features: an intercept and log-scaled total weight, peak passage weight and length."""
    total, peak = np.zeros((2, len(tokens.counts)))
    if clauses:
        text_indices, starts, _, weights = map(np.array, zip(*clauses, strict=True))
        passage_ends = np.minimum(
            starts + PASSAGE_TOKENS, tokens.offsets[text_indices + 1]
        )
        ranges = np.column_stack(
            [np.arange(len(starts)), np.searchsorted(starts, passage_ends)]
        )
        np.add.at(total, text_indices, weights)
        np.maximum.at(
            peak,
            text_indices,
            np.add.reduceat(np.append(weights, 0), ranges.ravel())[::2],
        )
    log_features = np.log1p([total, peak, tokens.counts / PASSAGE_TOKENS])
    return np.column_stack([np.ones(len(total)), *log_features])


def _format_clauses(tokens: TokenizedTexts, clauses: list[Clause]) -> pa.ListArray:
    """Return the wording and weight of each clause, grouped by text."""
    ids = [tokens.ids[clause.start : clause.stop] for clause in clauses]
    clause_tokens = tokens.vocabulary.take(np.concatenate([tokens.ids[:0], *ids]))
    wording = pc.binary_join(
        pa.ListArray.from_arrays(prefix_sums([*map(len, ids)]), clause_tokens), " "
    )
    weights = pa.array([clause.weight for clause in clauses], pa.float64())
    offsets = np.searchsorted(
        [clause.text for clause in clauses], np.arange(len(tokens.offsets))
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([wording, weights], ["wording", "weight"])
    )


def _collect_features(
    sample: DataFrame, extractor: Callable[[pa.Array], pa.Array], return_type: str
) -> tuple[np.ndarray, pa.ListArray]:
    """Collect the label and a short feature list for each text to the driver, ordered by ``doc_id``."""
    features = sample.select(
        "doc_id", "label", map_texts("text", extractor, return_type).alias("numbers")
    )
    table = features.toArrow().sort_by("doc_id")
    return table["label"].to_numpy(), table["numbers"].combine_chunks()


def _generate_candidate_stems(
    sample: DataFrame, clean_penalty: float, batch_size: int
) -> Iterator[list[str]]:
    """Yield batches of the out-of-lexicon tokens and prefixes associated with toxic documents, best first."""
    counts = sample.mapInArrow(_token_counts, "token string, toxic long, clean long")
    association = F.sum("toxic") - clean_penalty * F.sum("clean")
    tokens = counts.groupBy("token").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    padded = concat("token", lit(" "))
    stems = array_distinct(
        array(padded, *(substring(padded, 1, n) for n in _STEM_LETTERS))
    )
    candidates = (
        tokens.withColumn("stem", explode(stems))
        .groupBy("stem")
        .agg(association.alias("leaning"))
        .filter(col("leaning") * np.log(2) >= _MIN_GAIN)
        .selectExpr("-leaning AS weakness", "-length(stem) AS brevity", "stem")
    )
    remaining = candidates = materialize(candidates, "stems")
    while batch := remaining.orderBy(*candidates.columns).take(batch_size):
        yield [row.stem for row in batch]
        last_key = [
            lit(value).alias(name) for name, value in batch[-1].asDict().items()
        ]
        remaining = candidates.filter(struct(*candidates.columns) > struct(*last_key))


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents that contain each token outside the built-in lexicon."""
    grammar = Grammar()
    for batch in batches:
        for label in (0, 1):
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                tokens = tokenize(texts)
                doc_freq = np.bincount(
                    tokens.distinct()[1], minlength=len(tokens.vocabulary)
                )
                columns = [tokens.vocabulary, doc_freq * label, doc_freq * (1 - label)]
                is_unknown = grammar.symbols(tokens.vocabulary) == TokenClass.OTHER
                yield pa.record_batch(columns, ["token", "toxic", "clean"]).filter(
                    is_unknown
                )


def _stem_hits(grammar: Grammar, stems: Sequence[str], texts: pa.Array) -> pa.ListArray:
    """Return, per text, the longest stem's index for each distinct matching token; -1 for a known insult."""
    tokens = tokenize(texts)
    symbols = grammar.symbols(tokens.vocabulary)
    stem_indices = np.where(
        symbols == TokenClass.OTHER, match_longest_stem(tokens.vocabulary, stems), -1
    )
    text_indices, token_ids, _ = tokens.distinct()
    is_hit = ((stem_indices >= 0) | (symbols == TokenClass.INSULT))[token_ids]
    offsets = np.searchsorted(text_indices[is_hit], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.array(stem_indices[token_ids[is_hit]], pa.int32())
    )


def _select_stems(
    candidates: list[str], hits: pa.ListArray, text_weights: np.ndarray
) -> list[str]:
    """Greedily select the candidates, best first, whose marginal gain is at least ``_MIN_GAIN``.

    Additional hits in a document have diminishing returns. A harmless word that happens to appear in
    many copies of one toxic document is therefore skipped once the actual insults there are known.
    """
    text_indices = pc.list_parent_indices(hits).to_numpy()
    stem_indices = hits.flatten().to_numpy()
    known_hits = np.bincount(
        text_indices[stem_indices < 0], minlength=len(text_weights)
    )
    order = np.argsort(stem_indices)
    _, *postings = np.split(
        text_indices[order],
        np.searchsorted(stem_indices[order], np.arange(len(candidates))),
    )
    indices_by_prefix = defaultdict(list)
    for index, stem in enumerate(candidates):
        for prefix in {stem, *(stem[:length] for length in _STEM_LETTERS)}:
            indices_by_prefix[prefix].append(index)

    selected = []
    for stem in candidates:
        covered = np.concatenate([postings[index] for index in indices_by_prefix[stem]])
        matched_texts, counts = np.unique(covered, return_counts=True)
        if (
            text_weights[matched_texts]
            @ np.log1p(counts / (1 + known_hits[matched_texts]))
            >= _MIN_GAIN
        ):
            selected.append(stem)
            known_hits[matched_texts] += counts
            for index in indices_by_prefix[stem]:
                postings[index] = text_indices[:0]
    return selected


def _extract_feature_lists(grammar: Grammar, texts: pa.Array) -> pa.ListArray:
    tokens = tokenize(texts)
    return pa.array(
        _extract_features(tokens, list(grammar.clauses(tokens))).tolist(),
        pa.list_(pa.float64()),
    )


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with an L2 penalty towards the prior, using damped Newton steps."""
    prior = np.array(_PRIOR)
    prior_precision = np.diag(_PRIOR_STRENGTH)
    coefficients = prior.copy()
    for _ in range(50):
        predicted = logistic(features @ coefficients)
        gradient = features.T @ (labels - predicted) - prior_precision @ (
            coefficients - prior
        )
        hessian = (
            features.T * (predicted * (1 - predicted)) @ features + prior_precision
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    return tuple(coefficients.tolist())
