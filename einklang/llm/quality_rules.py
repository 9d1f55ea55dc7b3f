"""Quality rules combined by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule votes for a document, votes against it, or abstains. No ground-truth labels are needed:
expectation-maximisation estimates the rules' accuracies from their agreement across the corpus. Each
document is then scored by its posterior probability, so one negative vote from an unreliable rule
does not reject it as it would if all rules had to pass.

Documents are processed with SQL functions only. Estimation needs just the document count per vote
pattern, and there are at most ``3 ** n_rules`` patterns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    exp,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from einklang.llm.words import WORD, extract_words
from einklang.storage.scratch import materialize

FOR, ABSTAIN, AGAINST = 1, 0, -1
MAX_RULES = 12

# Prior accuracies of a rule and their weight as a pseudo-count of votes. A rule rarely rejects a good
# document, but it detects only one kind of defect and so accepts most bad ones.
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.3
_PRIOR_VOTES = 10.0
_MAX_ITERATIONS, _TOLERANCE = 200, 1e-9
_POSITION_BITS = 32


class LabelingRule(NamedTuple):
    """Two SQL conditions on the :func:`compute_text_stats` columns. The rule abstains if neither holds."""

    name: str
    against: str
    in_favour: str

    def vote(self) -> Column:
        """Return a column that evaluates to ``AGAINST``, ``FOR`` or ``ABSTAIN``."""
        return (
            when(expr(self.against), AGAINST)
            .when(expr(self.in_favour), FOR)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabelingRule("symbols", "n_symbols > 0.2 * n_words", "n_symbols < 0.03 * n_words"),
    LabelingRule(
        "word_length",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
        "word_chars > 4 * n_words AND word_chars < 6.5 * n_words",
    ),
    LabelingRule(
        "shouting", "n_capitals > 0.4 * word_chars", "n_capitals < 0.1 * word_chars"
    ),
    LabelingRule(
        "exclamations",
        "n_exclamations > 0.3 * n_words",
        "n_exclamations < 0.05 * n_words",
    ),
    LabelingRule(
        "letters", "n_letters < 0.7 * word_chars", "n_letters > 0.9 * word_chars"
    ),
    LabelingRule(
        "real_words",
        "n_letterless_words > 0.25 * n_words",
        "n_letterless_words < 0.08 * n_words",
    ),
    LabelingRule(
        "function_words",
        "n_words >= 30 AND n_short_words < 0.08 * n_words",
        "n_short_words > 0.2 * n_words",
    ),
    LabelingRule(
        "repeated_phrases",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.15 * n_words",
    ),
    LabelingRule(
        "repeated_lines",
        "n_dup_lines > 0.4 * n_lines",
        "n_lines > 2 AND n_dup_lines < 0.1 * n_lines",
    ),
    LabelingRule(
        "vocabulary",
        "n_words >= 30 AND n_distinct_words < 2.5 * sqrt(n_words)",
        "n_distinct_words > 5 * sqrt(n_words)",
    ),
)


class LabelModel(NamedTuple):
    """The class prior for good documents, and each rule's accuracy on good and bad documents."""

    good_share: float
    on_good: Sequence[float]
    on_bad: Sequence[float]

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return the log-likelihood ratio that a vote adds to the log-odds of a document being good."""
        on_good = self.on_good[rule_index]
        on_bad = self.on_bad[rule_index]
        return math.log(
            {FOR: on_good / (1 - on_bad), ABSTAIN: 1, AGAINST: (1 - on_good) / on_bad}[
                vote
            ]
        )

    def prior_log_odds(self) -> float:
        """Return the log-odds for a document on which all rules abstain."""
        return math.log(self.good_share / (1 - self.good_share))


class LabelingResult(NamedTuple):
    """Scored documents and the label model fitted to them."""

    rows: DataFrame
    model: LabelModel


def label_documents(
    documents: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> LabelingResult:
    """Extend :func:`compute_text_stats` with per-rule ``votes`` and the ``posterior`` quality probability.

    The built-in rules all abstain on a text without words, so its posterior is the corpus's fraction
    of good documents. Every input row, including duplicates, contributes to the estimate and is scored.
    Empty input produces no rows and the prior model.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give from 1 to {MAX_RULES} rules")
    text_stats = materialize(compute_text_stats(documents), "measures")
    with_votes = text_stats.withColumn(
        "votes", struct(*(rule.vote().alias(rule.name) for rule in rules))
    )
    pattern_counts = sorted(
        (tuple(pattern), count)
        for pattern, count in with_votes.groupBy("votes").count().collect()
    )
    model = estimate_accuracies(pattern_counts, len(rules))

    log_odds = lit(model.prior_log_odds())
    for rule_index, rule in enumerate(rules):
        evidence_by_vote = lit(
            [model.evidence(rule_index, vote) for vote in (AGAINST, ABSTAIN, FOR)]
        )
        log_odds += evidence_by_vote[col("votes")[rule.name] - AGAINST]
    return LabelingResult(
        with_votes.withColumn("posterior", 1 / (1 + exp(-log_odds))), model
    )


def compute_text_stats(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and counts over its full text (0 for null). Other columns are ignored.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts those in ``#*$%&|<>``. Lines
    are split on line feeds and counted if they contain a word; ``n_dup_lines`` counts those that duplicate
    an earlier line. ``n_repeat_words`` counts the words covered by a trigram that occurs more than once.
    """
    texts = documents.selectExpr("doc_id", "coalesce(text, '') AS text")
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD))
    # Strip lowercase ASCII letters and whitespace so that character counts scan a much shorter string.
    stripped_text = regexp_replace("text", r"[a-z\s]+", "")
    tokenized = texts.withColumns(
        {"words": extract_words("text"), "lines": lines, "marks": stripped_text}
    )
    tokenized = tokenized.withColumn("runs", _hash_trigrams(col("words")))

    def count_matches(pattern: str, column: str = "marks") -> Column:
        return regexp_count(column, lit(pattern))

    word_chars = length(array_join("words", ""))
    counts = {
        "n_words": size("words"),
        "word_chars": word_chars,
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words"), col("runs")),
        "n_distinct_words": size(array_distinct("words")),
        "n_letters": word_chars - count_matches(r"[^\p{L}\s]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_exclamations": count_matches("!"),
        "n_letterless_words": count_matches(r"(?<!\S)[^\p{L}\s]++(?!\S)", "text"),
        "n_short_words": count_matches(r"(?<!\S)\p{L}{1,3}+(?!\p{L})", "text"),
    }
    return tokenized.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def estimate_accuracies(
    pattern_counts: Sequence[tuple[Sequence[int], int]], n_rules: int
) -> LabelModel:
    """Fit a label model by expectation-maximisation over ``(vote pattern, document count)`` pairs."""
    model = LabelModel(0.5, [_PRIOR_ON_GOOD] * n_rules, [_PRIOR_ON_BAD] * n_rules)
    n_documents = sum(count for _, count in pattern_counts)
    for _ in range(_MAX_ITERATIONS):
        n_good = 0.0
        good_votes, bad_votes = (
            [dict.fromkeys((FOR, ABSTAIN, AGAINST), 0.0) for _ in range(n_rules)]
            for _ in range(2)
        )
        for votes, count in pattern_counts:
            log_odds = model.prior_log_odds() + sum(
                map(model.evidence, range(n_rules), votes)
            )
            expected_good = count / (1 + math.exp(-log_odds))
            n_good += expected_good
            for rule_index, vote in enumerate(votes):
                good_votes[rule_index][vote] += expected_good
                bad_votes[rule_index][vote] += count - expected_good
        previous = model
        model = LabelModel(
            (n_good + 1) / (n_documents + 2),
            [
                _accuracy(counts[FOR], counts[AGAINST], _PRIOR_ON_GOOD)
                for counts in good_votes
            ],
            [
                _accuracy(counts[AGAINST], counts[FOR], _PRIOR_ON_BAD)
                for counts in bad_votes
            ],
        )
        if (
            math.dist(
                [*previous.on_good, *previous.on_bad], [*model.on_good, *model.on_bad]
            )
            < _TOLERANCE
        ):
            break
    return model


def _accuracy(n_correct: float, n_incorrect: float, prior: float) -> float:
    return (n_correct + prior * _PRIOR_VOTES) / (n_correct + n_incorrect + _PRIOR_VOTES)


def _hash_trigrams(words: Column) -> Column:
    """Return a sorted array with one key per word trigram: hash in the high bits, position in the low."""

    def encode_trigram(word: Column, position: Column) -> Column:
        return (
            shiftleft(
                F.hash(word, words[position + 1], words[position + 2]).cast("long"),
                _POSITION_BITS,
            )
            + position
        )

    return sort_array(
        transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), encode_trigram)
    )


def _count_repeated_words(words: Column, trigram_keys: Column) -> Column:
    """Count the words covered by repeated trigrams, given the keys from :func:`_hash_trigrams`.

    Only trigrams that share a hash are converted to strings. Each is tagged with its position, and
    sorting them makes true duplicates adjacent.
    """

    def has_duplicate_hash(key: Column, index: Column) -> Column:
        key_hash, *adjacent_hashes = (
            shiftright(k, _POSITION_BITS)
            for k in (key, *_neighbours(trigram_keys, index))
        )
        return key_hash.isin(*adjacent_hashes)

    def format_trigram(key: Column) -> Column:
        position = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return concat_ws(
            " ",
            words[position],
            words[position + 1],
            words[position + 2],
            position.cast("string"),
        )

    candidates = transform(F.filter(trigram_keys, has_duplicate_hash), format_trigram)

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prefix = concat(substring_index(entry, " ", 3), lit(" "))
            previous_entry, next_entry = _neighbours(sorted_entries, index)
            return previous_entry.startswith(prefix) | next_entry.startswith(prefix)

        duplicates = F.filter(sorted_entries, is_duplicate)
        return sort_array(
            transform(
                duplicates, lambda entry: substring_index(entry, " ", -1).cast("int")
            )
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, index: least(start - get(starts, index - 1), lit(3))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    # Transforming a one-element array binds the element to a variable, so it is evaluated once per text.
    return transform(
        transform(array(sort_array(candidates)), find_duplicate_starts),
        count_covered_words,
    )[0]


def _neighbours(entries: Column, index: Column) -> tuple[Column, Column]:
    return get(entries, index - 1), get(entries, index + 1)
