"""Tests for the toxicity clause grammar, supervised training and held-out accuracy.

The abusive sentences are synthetic test data.
"""

from __future__ import annotations

import random
import zlib
from functools import reduce
from pathlib import Path

import pyarrow as pa
import pytest

from einklang.llm.queries import toxicity_scores
from einklang.llm.toxic_grammar import CASCADE, TokenClass
from einklang.llm.toxicity import ToxicityModel, fit_toxicity_model, toxicity
from einklang.llm.transducers import TransitionTable, compose
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    read_column_by_id,
    documents,
    labels,
    prose,
)


def assess(text: str, model: ToxicityModel = ToxicityModel()) -> dict:
    return model.assess(pa.array(["he said you", text, "you"]))[1].as_py()


@pytest.mark.parametrize(
    ("text", "weights", "toxic"),
    [
        ("Take out the trash.", [1.0], False),
        ("You are an IDIOT!", [3.0], True),
        ("you,idiot;*moron*", [1.0, 1.0], True),
        ("What a stupid clown", [2.5], True),
        ("You’re not an idiot.", [], False),
        ("You are not clever but a moron, you loser", [1.0, 3.0], True),
        ("He called you an idiot. You thanked him.", [0.1], False),
        ('The note read "you idiot, you loser" in red.', [0.1, 0.1], False),
        ("I said you are an idiot.", [3.0], True),
        ("I will kill you.", [4.0], True),
        ("Ich werde dich umbringen", [4.0], True),
        ("I will never hurt you.", [], False),
        ("This will kill the process for you.", [], False),
        ("Smoking can kill you.", [], False),
        ("I didn't call you stupid.", [], False),
        ('She said "Hello." You are an idiot.', [3.0], True),
        ('"You idiot!" He left.', [0.1], False),
        ("ann: bob said hi\nbob: i will kill you", [4.0], True),
        ('a 5" nail\r\nyou are a moron', [3.0], True),
        ("You are not\nan idiot.", [], False),
        ("I will\nkill you.", [4.0], True),
        ("Nobody asked, just go kill yourself", [4.0], True),
        ("If you burn yourself, cool the wound.", [], False),
        ("Please don't hurt yourself.", [], False),
        ("Burn your old letters.", [], False),
        ("Consider yourself a loser.", [3.0], True),
    ],
)
def test_clause_weights_depend_on_structure(text, weights, toxic):
    result = assess(text)
    assert [clause["weight"] for clause in result["clauses"]] == weights
    assert (result["score"] >= 0.5) == toxic


def test_composed_table_matches_sequential_transducers():
    symbols = random.Random(1).choices(
        list(TokenClass), [4, 3, 3, 3, 3, 1, 1, 1, 1, 1, 2, 1, 1, 2], k=20_000
    )
    composed = list(
        TransitionTable.of(reduce(compose, CASCADE), list(TokenClass)).weights(symbols)
    )
    weights = [0.0] * len(symbols)
    for transducer in CASCADE:
        state = transducer.start
        for i, symbol in enumerate(symbols):
            state, symbols[i], weight = transducer.arc(state, symbol)
            weights[i] += weight
            assert symbol != TokenClass.STOP or state == transducer.start
    assert composed == pytest.approx(weights)


def test_detects_and_extracts_threat_at_end_of_long_text():
    result = assess(prose(1, 50_000) + ". We will hurt you")
    assert result["score"] > 0.9 and result["clauses"] == [
        {"wording": "we will hurt you", "weight": 4.0}
    ]


def test_learns_insult_stems_but_not_benign_words_from_duplicated_text(spark):
    def make_abusive_text(seed: int) -> str:
        return f"{prose(seed)} gronk{'abcde'[seed % 5]} {prose(-seed)} gronk{'fgh'[seed % 3]}"

    duplicate = " and ".join([*(f"gronk{letter}" for letter in "abcdefgh"), "teapot"])
    toxic = [*map(make_abusive_text, range(1, 16)), *[duplicate] * 15]
    clean = [prose(n, 160) for n in range(100, 300)]
    docs_df = documents(spark, enumerate(toxic + clean))
    model = fit_toxicity_model(
        docs_df, labels(spark, enumerate([1] * len(toxic) + [0] * len(clean)))
    )
    assert model.grammar.insult_stems == ("gronk",)
    assert assess("the gronkish one is a gronkle", model)["score"] > 0.5
    assert assess("they are not gronkish, and he is no gronkle", model)["score"] < 0.5


def make_long_toxic_text() -> str:
    """Generate a synthetic toxic text whose benign words yield thousands of candidate stems."""
    rng = random.Random(7)
    return (
        " ".join("".join(rng.choices("cjpqwxy", k=10)) for _ in range(900))
        + ". You idiot, you moron."
    )


def fit_with_baseline_texts(
    spark, extra_toxic_texts: list[str], **options
) -> ToxicityModel:
    """Fit a model on the given toxic texts, 12 texts with a synthetic insult and 400 clean texts."""
    abusive = [
        f"{prose(n)} gronk{'abcd'[n % 4]} gronk{'efg'[n % 3]}" for n in range(12)
    ]
    toxic = abusive + extra_toxic_texts
    clean = [prose(n, 160) for n in range(100, 500)]
    labels_df = labels(spark, enumerate([1] * len(toxic) + [0] * len(clean)))
    return fit_toxicity_model(
        documents(spark, enumerate(toxic + clean)), labels_df, **options
    )


def test_training_deduplicates_long_toxic_texts(spark):
    model = fit_with_baseline_texts(spark, [make_long_toxic_text()] * 300)
    assert model.grammar.insult_stems == ("gronk",)
    assert model.coefficients == pytest.approx(
        fit_with_baseline_texts(spark, [make_long_toxic_text()]).coefficients
    )
    assert assess("the gronkish one is a gronkle", model)["score"] > 0.5


def test_learns_insult_stem_regardless_of_candidate_rank(spark):
    toxic_texts = [f"{make_long_toxic_text()} {n}" for n in range(40)]
    stems = fit_with_baseline_texts(spark, toxic_texts).grammar.insult_stems
    assert "gronk" in stems
    assert (
        stems
        == fit_with_baseline_texts(
            spark, toxic_texts, stems_per_pass=100_000
        ).grammar.insult_stems
    )


@pytest.mark.parametrize(
    "given", [[], [(3, 1)], [(3, 1), (6, 0), (7, 0), (8, 0), (50, 0), (1, 0)]]
)
def test_edge_case_rows_are_non_toxic_regardless_of_labels(spark, given):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    toxicity_col = toxicity("text", fit_toxicity_model(docs_df, labels(spark, given)))
    results = dict(docs_df.select("text", toxicity_col).collect())
    assert results[None] == results[""]
    assert all(0 < score < 0.5 and clauses == [] for score, clauses in results.values())
    assert documents(spark, []).select(toxicity_col).collect() == []


def test_held_out_recall_meets_threshold_for_each_class(spark, medium):
    large_dir = str(Path(medium).with_name("sf0.1"))
    true_labels = read_column_by_id(large_dir, "labels", "toxic")
    rows = toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
