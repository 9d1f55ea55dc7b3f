"""Tests for the pipeline stages from raw documents to packed sequences."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from einklang.storage.scratch import materialize
from tests.llm.samples import EDGE_CASE_DOCUMENTS, read_column_by_id, documents


def test_each_stage_transforms_previous_stage_output(spark, medium):
    texts = read_column_by_id(medium, "documents", "text")
    quality, toxic = (
        read_column_by_id(medium, "labels", name) for name in ("quality", "toxic")
    )
    clean_texts = [
        texts[key]
        for key in quality
        if quality[key] and not toxic[key] and len(texts[key]) > 2_000
    ][:6]
    # Inject synthetic low-quality, toxic and duplicate documents.
    injected = {
        200: " | ".join(word for word in clean_texts[0].split() if len(word) > 5),
        201: clean_texts[1] + " You are a worthless idiot.",
        202: clean_texts[2],
        203: clean_texts[3] + " And so on.",
    }
    docs_df = documents(
        spark, [*enumerate(clean_texts, 100), *injected.items(), *EDGE_CASE_DOCUMENTS]
    )
    columns, id_counts = docs_df.columns, {}
    for name, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, medium), name)
        assert docs_df.columns == columns
        id_counts[name] = Counter(row.doc_id for row in docs_df.collect())

    def get_remaining_injected_ids(stage_name: str) -> list[int]:
        assert all(id_counts[stage_name][doc_id] == 1 for doc_id in range(100, 106))
        return sorted(id_counts[stage_name].keys() & injected.keys())

    assert get_remaining_injected_ids("quality") == [201, 202, 203]
    assert get_remaining_injected_ids("toxicity") == [202, 203]
    assert get_remaining_injected_ids("near_duplicates") == []
    assert (
        id_counts["mixing"].keys() <= id_counts["near_duplicates"].keys()
        and max(id_counts["mixing"].values()) > 1
    )
    pieces = STAGES[-1][1](spark, docs_df, medium).filter("start = 0").collect()
    assert Counter(piece.doc_id for piece in pieces) == id_counts["mixing"]


def test_filters_nearly_all_low_quality_and_toxic_documents(spark, medium):
    quality, toxic = (
        read_column_by_id(medium, "labels", name) for name in ("quality", "toxic")
    )
    packed_ids = {
        piece.doc_id for piece in run(spark, medium).collect()
    } & quality.keys()
    clean_ids = {key for key in quality if quality[key] and not toxic[key]}
    assert len(packed_ids - clean_ids) <= 0.01 * len(packed_ids) and len(
        packed_ids
    ) > 0.7 * len(clean_ids)


def test_empty_corpus_returns_no_pieces(spark, small, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{small}/{table}")[:0], tmp_path / table)
    assert run(spark, str(tmp_path)).collect() == []
