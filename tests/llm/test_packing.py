"""Tests for sum-of-squares bin packing, including that every token is packed exactly once."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from einklang.llm import tokens
from einklang.llm.packing import (
    OpenWindows,
    PackingConfig,
    Piece,
    fill_windows,
    pack_documents,
    unpack_pieces,
)
from einklang.llm.queries import TOKENIZER, packed_pieces
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    prose,
)


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name: str = TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_piece_placement_minimizes_sum_of_squares():
    length, rng = 24, random.Random(1)
    windows, level_counts = OpenWindows(length), Counter()

    def simulate_placement(level: int, size: int) -> Counter:
        return (
            level_counts
            - Counter([level])
            + Counter([level + size] * (level + size < length))
        )

    for _ in range(2_000):
        size = rng.randint(1, length)
        candidates = [level for level in (0, *level_counts) if level + size <= length]
        best = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, size).values()),
                -level,
            ),
        )
        assert windows.best_level(size) == best
        assert bool(windows.place(Piece(0, 0, size, np.zeros(size)))) == (
            best + size == length
        )
        level_counts = simulate_placement(best, size)


@pytest.mark.parametrize(
    ("min_gap", "n_windows", "n_pieces"), [(10, 100, 100), (1, 60, 140)]
)
def test_splits_documents_to_fill_gaps_only_when_min_gap_allows(
    min_gap, n_windows, n_pieces
):
    config = PackingConfig(end_id=1, length=10, max_open=20, min_gap=min_gap)
    windows = list(fill_windows(((n, np.arange(5)) for n in range(100)), config))
    assert (len(windows), sum(map(len, windows))) == (n_windows, n_pieces)
    position_counts = Counter(
        (p.doc_id, p.start + i) for w in windows for p in w for i in range(len(p.ids))
    )
    assert position_counts == Counter((n, i) for n in range(100) for i in range(6))


def test_per_word_encoding_matches_tokenizer(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 100)
    rng = random.Random(1)
    alphabet = "aA's1. \t\n\x0b\x1f\x85\xa0 ́Σİß😀"
    random_texts = ["".join(rng.choices(alphabet, k=30)) for _ in range(300)]
    encoder = tokens.Encoder(Path(tokenizer_file()).read_text("utf-8"), by_word=True)
    punctuated = ["İstanbul a.b,c .d it's. e.'s ,."]
    for texts in (
        [prose(1)],
        [prose(1), prose(2)],
        EDGE_CASE_TEXTS,
        random_texts,
        punctuated,
        [],
    ):
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
        ] == reference_token_ids(texts)


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        tokens.Encoder(
            Path(tokenizer_file("byte_bpe_50k.json")).read_text("utf-8"), by_word=True
        )


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_packs_every_token_of_edge_case_rows_once(spark, name, by_word):
    config = PackingConfig(end_id=1, length=100)
    packed_df = pack_documents(
        documents(spark, EDGE_CASE_DOCUMENTS),
        tokenizer_file(name),
        config,
        by_word=by_word,
    )
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in unpack_pieces(packed_df).collect()
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    encoded = zip(
        EDGE_CASE_DOCUMENTS,
        reference_token_ids([row[1] for row in EDGE_CASE_DOCUMENTS], name),
        strict=True,
    )
    assert actual == Counter(
        (row[0], len(ids) + 1, position, token)
        for row, ids in encoded
        for position, token in enumerate([*ids, 1])
    )
    assert (
        pack_documents(documents(spark, []), tokenizer_file(name), config).collect()
        == []
    )


@pytest.mark.parametrize(("n_words", "padding"), [(2, [9] * 7), (3, []), (9, [])])
def test_pads_sequences_unless_full_or_length_is_power_of_two(spark, n_words, padding):
    text = "a " * n_words
    config = PackingConfig(end_id=1, length=10, pad_id=9)
    (sequence,) = pack_documents(
        documents(spark, [(1, text)]), tokenizer_file(), config
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *reference_token_ids([text])[0],
        1,
        *padding,
    ]


def test_packs_corpus_contiguously_with_little_padding(spark, medium):
    texts = read_column_by_id(medium, "documents", "text")
    encoded = {
        key: np.array([*ids, 1], "<u4")
        for key, ids in zip(texts, reference_token_ids(texts.values()), strict=True)
    }
    pieces = packed_pieces(spark, medium).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(encoded[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            encoded[piece.doc_id][piece.start :][: piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {key: len(ids) for key, ids in encoded.items()}
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.98 * 2048 * len(sequence_lengths)
