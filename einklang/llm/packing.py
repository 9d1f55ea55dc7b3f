"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

A histogram counts the open windows (bins) at each fill level. Each document is assigned to the level
that minimises the sum of the squared counts. This keeps gaps of all sizes available, so later
documents can find an exact fit. The algorithm is online: each task packs its own documents as it
tokenises them, and no tokens are shuffled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from einklang.llm.tokens import Encoder

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    [("n_tokens", pa.int64()), ("ids", pa.binary()), ("pieces", pa.list_(_PIECE_TYPE))]
)
_BATCH_TOKENS = 2**20


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Attributes:
        end_id: End-of-document token id, appended to every document.
        length: Sequence length in tokens. Shorter sequences are padded unless their length is a
            power of two, since trainers with length bucketing accept those as they are.
        pad_id: Padding token id.
        max_open: Maximum number of open windows per task, which bounds memory use.
        min_gap: When open windows are flushed, the emptiest are split to fill gaps of at least this
            many tokens in the others. Set to ``length`` to disable this, so that a document is
            split only if it is longer than a sequence.
    """

    end_id: int
    length: int = 2048
    pad_id: int = 0
    max_open: int = 4096
    min_gap: int = 32

    def __post_init__(self):
        if min(self.length, self.max_open, self.min_gap) < 1:
            raise ValueError(f"not a usable packing: {self}")


class Piece(NamedTuple):
    """A contiguous slice of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, index: int) -> tuple[Piece, Piece]:
        """Split the piece into its first ``index`` token ids and the remainder."""
        return self._replace(ids=self.ids[:index]), self._replace(
            start=self.start + index, ids=self.ids[index:]
        )


Window = list[Piece]


class OpenWindows:
    """Partially filled windows, indexed and counted by fill level."""

    def __init__(self, length: int):
        self.length = length
        self.total = 0
        self._counts = np.zeros(length + 1, np.int64)
        self._at_level: list[list[Window]] = [[] for _ in range(length)]

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding a piece minimises the sum of squares.

        Ties go to the highest level. Level 0 is a new window; it and the full level are not in the sum.
        """
        source_counts = self._counts[: self.length - size + 1]
        target_counts = self._counts[size:]
        delta = 2 * (target_counts - source_counts + 1)
        delta[0] -= 1
        delta[-1] -= 1
        delta[1:][source_counts[1:] == 0] = np.iinfo(delta.dtype).max
        return len(delta) - 1 - int(delta[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece to the best window, and return that window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = [*self._take(level), piece] if level else [piece]
        level += len(piece.ids)
        if level == self.length:
            return window
        self._at_level[level].append(window)
        self._counts[level] += 1
        self.total += 1
        return None

    def close(self, min_gap: int) -> Iterator[Window]:
        """Flush all windows, filling gaps in the fuller ones with tokens from the emptier ones."""
        levels = np.repeat(np.arange(self.length + 1), self._counts).tolist()
        windows = deque(self._take(level) for level in levels)
        while windows:
            window = windows.pop()
            gap = self.length - sum(len(piece.ids) for piece in window)
            while windows and gap >= min_gap:
                head, tail = windows[0].pop().cut(gap)
                window.append(head)
                gap -= len(head.ids)
                if len(tail.ids):
                    windows[0].append(tail)
                elif not windows[0]:
                    windows.popleft()
            yield window

    def _take(self, level: int) -> Window:
        self._counts[level] -= 1
        self.total -= 1
        return self._at_level[level].pop()


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    config: PackingConfig,
    *,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise and pack texts without truncation, placing each token in exactly one sequence.

    Returns one row per sequence, with a unique ``sequence_id``, ``n_tokens`` before padding, the padded
    ``ids`` as little-endian unsigned 32-bit integers, and the document ``pieces`` it contains.

    A null or empty text produces only the end token. Rows with a null or duplicate id are packed as
    separate documents. Other columns are ignored, and empty input produces no sequences.

    Args:
        documents: DataFrame with an integer ``doc_id`` column and a ``text`` column.
        tokenizer_file: A ``tokenizers`` JSON file. It is broadcast, so executors need no access to it.
        config: Packing configuration.
        by_word: See :class:`Encoder`.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json.value, by_word)
        encoded = (
            document
            for batch in batches
            for document in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
            )
        )
        sequences = (
            _build_sequence(window, config) for window in fill_windows(encoded, config)
        )
        while chunk := list(islice(sequences, 1 + _BATCH_TOKENS // config.length)):
            yield pa.RecordBatch.from_pylist(chunk, _SEQUENCE_SCHEMA)

    # Sort deterministically so that a retried task produces the same sequences and sequence ids.
    texts = documents.select(col("doc_id").cast("long"), "text")
    ordered = texts.sortWithinPartitions(xxhash64("doc_id", "text"))
    packed = ordered.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
    return packed.select(monotonically_increasing_id().alias("sequence_id"), "*")


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of that sequence's ``ids``."""
    bytes_per_id = _TOKEN_ID_DTYPE.itemsize
    ids_expr = f"substring(ids, int(piece.offset * {bytes_per_id} + 1), int(piece.length * {bytes_per_id}))"
    fields = ", ".join(f"piece.{field.name}" for field in _PIECE_TYPE)
    return sequences.selectExpr(
        "sequence_id",
        f"inline(transform(pieces, piece -> struct({fields}, {ids_expr} AS ids)))",
    )


def fill_windows(
    documents: Iterable[tuple[int | None, np.ndarray]], config: PackingConfig
) -> Iterator[Window]:
    """Pack a stream of ``(doc_id, token_ids)`` pairs into windows."""
    windows = OpenWindows(config.length)
    for doc_id, ids in documents:
        ids = np.append(ids, config.end_id)
        for start in range(0, len(ids), config.length):
            piece = Piece(
                doc_id,
                start,
                len(ids),
                ids[start : start + config.length].astype(_TOKEN_ID_DTYPE),
            )
            if full_window := windows.place(piece):
                yield full_window
        if windows.total >= config.max_open:
            yield from windows.close(config.min_gap)
    yield from windows.close(config.min_gap)


def _build_sequence(window: Window, config: PackingConfig) -> dict:
    ids = np.full(config.length, config.pad_id, _TOKEN_ID_DTYPE)
    pieces = []
    n_tokens = 0
    for piece in window:
        ids[n_tokens : n_tokens + len(piece.ids)] = piece.ids
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        n_tokens += len(piece.ids)
    output_ids = ids[:n_tokens] if n_tokens.bit_count() == 1 else ids
    return {"n_tokens": n_tokens, "ids": output_ids.tobytes(), "pieces": pieces}
