"""Tests for summarizing large sorted ranges in the mutual information estimator."""

import tracemalloc

import numpy as np
import pytest

from riskframe.operators import mutual_information


def test_chunked_range_summary_matches_unchunked_with_bounded_memory(monkeypatch):
    rng = np.random.default_rng(0)
    values = np.sort(rng.normal(size=300_000))
    class_counts = rng.integers([[1], [0]], 5, (2, 300_000))
    tracemalloc.start()
    chunked = mutual_information._summarize_range(0, 0, values, class_counts, 3)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 20 * values.nbytes

    monkeypatch.setattr(mutual_information, "_VALUES_AT_ONCE", len(values))
    unchunked = mutual_information._summarize_range(0, 0, values, class_counts, 3)
    assert chunked["crowding"][0].as_py() == pytest.approx(
        unchunked["crowding"][0].as_py(), rel=1e-12
    )
