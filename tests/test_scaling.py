"""Graded datasets and replication: counts scale, everything else stays."""

from __future__ import annotations

import os
import tempfile


def test_later_calls_leave_a_replicated_summary_as_it_was(spark, sf0001, sf001):
    from lotlens.plans.band_jobs import replicated_model_summary_job

    first = replicated_model_summary_job(spark, sf0001)
    rows = sorted(map(str, first.collect()))
    replicated_model_summary_job(spark, sf001)
    replicated_model_summary_job(spark, sf0001)
    assert rows and sorted(map(str, first.collect())) == rows
