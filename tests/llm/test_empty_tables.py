"""Every operator and pipeline stage over tables without rows, with nulls in every column, and with repeated rows."""

from __future__ import annotations

import os

import pytest
from conftest import frame

import corpus_pipeline
from duet.llm import (chat_format, decontamination, license_scan, personal_data, quality_cotraining, quality_rules, repeated_passages,
                      shingle_join, source_mixing, token_files)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
QUERIES = [decontamination.benchmark_overlap, license_scan.document_licenses, personal_data.document_personal_data, quality_cotraining.document_scores,
           quality_rules.document_quality, repeated_passages.document_repeats, shingle_join.document_components, source_mixing.mixture_totals, token_files.document_tokens]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)] * 2 + [(2, "a b", None, None, 3)] * 2], ids=["no rows", "nulls and repeats"])
def test_operators_and_stages(spark, tmp_path, rows):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    frame(spark, rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, [], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    frame(spark, [], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for query in QUERIES:
        assert query(spark, str(tmp_path)).count() == len(rows), query.__name__
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)).count() <= 2 * len(rows), name


def test_no_conversations(spark):
    assert chat_format.chat_digests(frame(spark, [], "conv_id long, turn long, role string, text string")).collect() == []
