"""Current-state upserts: idempotent, order-independent, never overwritten by late old files."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from lodgekit.plans import current
from lodgekit.sources import tables
from tests.conftest import assert_same_rows


def test_upserting_files_in_any_order_or_twice_gives_the_batch_state(spark, sf001):
    raw = tables.listing_snapshots(spark, sf001)
    expected = current.current_listings(raw).collect()
    files = [r["file_name"] for r in raw.select("file_name").distinct().orderBy(F.col("file_name").desc()).collect()]
    first, second = files[: len(files) // 2], files[len(files) // 2 :]
    # Newest files first, then the older ones (landing late), then the first half again.
    state, seen = current.merge_batch(None, None, raw.where(F.col("file_name").isin(first)))
    state, seen = current.merge_batch(state, seen, raw.where(F.col("file_name").isin(second)))
    state, seen = current.merge_batch(state, seen, raw.where(F.col("file_name").isin(first)))
    assert_same_rows(state.collect(), expected)


def test_versioned_upsert_job_matches(spark, sf001):
    raw = tables.listing_snapshots(spark, sf001)
    got = current.upsert_files(spark, raw, tempfile.mkdtemp(prefix="run-"), batches=3)
    assert_same_rows(got.collect(), current.current_listings(raw).collect())
