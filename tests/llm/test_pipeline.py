"""Tests that each corpus pipeline stage is applied to the previous stage's output."""

import hashlib
import re

import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from jointstats.runtime import materialize
from tests.comparison import assert_rows
from tests.llm.texts import EDGE_CASE_ROWS

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_clean_sample_data_in_sequence(
    spark, sample_dir, sample_texts, tiktoken_ids
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    outputs = []
    input_dtypes = docs.dtypes
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        assert docs.dtypes == input_dtypes
        rows = docs.collect()
        assert all(row.n_chars == len(row.text) for row in rows)
        outputs.append({row.doc_id: row.text for row in rows})
    filtered, deduplicated, redacted, mixed = outputs
    assert sample_texts.items() > filtered.items() > deduplicated.items()
    assert (
        len(set(deduplicated.values()))
        == len(deduplicated)
        < len(set(filtered.values()))
    )
    assert redacted.keys() == deduplicated.keys() and redacted.items() > mixed.items()
    ids_with_secrets = {
        doc_id
        for doc_id, text in deduplicated.items()
        if re.search("[0-9a-f]{16}", text)
    }
    assert ids_with_secrets and ids_with_secrets == {
        doc_id for doc_id, text in deduplicated.items() if text != redacted[doc_id]
    }

    encoded = run(spark, sample_dir).select("doc_id", "token_ids", "decoded_sha256")
    expected = [
        (doc_id, tiktoken_ids(text), hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in mixed.items()
    ]
    assert_rows(encoded, expected)


@pytest.mark.parametrize(
    ("name", "counts"),
    [
        ("quality_rules", [6]),
        ("near_dedup", [7]),
        ("secret_scan", [11]),
        ("source_mixing", range(1, 11)),
        ("bpe_encoding", [11]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, frame, clashing, tmp_path, name, counts
):
    frame("doc_id long, quality int", (None, None)).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = clashing(
        frame(DOCUMENTS_SCHEMA, *((*row, None, None, None) for row in EDGE_CASE_ROWS))
    )
    stage = dict(STAGES)[name]
    result = stage(spark, docs, str(tmp_path))
    assert len(result.collect()) in counts
    assert name == "bpe_encoding" or result.columns == list(DOCUMENT_COLUMNS)
    assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
