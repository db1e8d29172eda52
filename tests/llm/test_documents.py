"""Tests for Arrow batch sizing in per-document processing."""

from __future__ import annotations

import pyarrow as pa

from reviewsurge.llm.documents import (
    ARROW_BATCH_BYTES_CONF,
    SLICE_BYTES,
    configure_arrow_batch_size,
    slice_batches,
)


def test_slices_batches_by_size_without_splitting_rows():
    texts = ["a" * (SLICE_BYTES // 2)] * 4 + ["b" * 3 * SLICE_BYTES, None, "c"]
    parts = [
        part["text"].to_pylist()
        for part in slice_batches([pa.record_batch({"text": texts})])
    ]
    assert parts == [texts[:2], texts[2:4], texts[4:5], texts[5:]]


def test_preserves_user_configured_arrow_batch_size(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(ARROW_BATCH_BYTES_CONF, "8m")
    for session in (default_session, tuned_session):
        configure_arrow_batch_size(session)
    assert default_session.conf.get(ARROW_BATCH_BYTES_CONF) == str(SLICE_BYTES)
    assert tuned_session.conf.get(ARROW_BATCH_BYTES_CONF) == "8m"
