"""Tests that queries expressible in SQL match their reference SQL statements."""

import pytest

from aeroledger.adsb import queries as adsb
from aeroledger.registry import queries as registry
from aeroledger.streaming import queries as streaming
from tests.support.data import assert_same_rows


def test_streaming_airframe_days_match_batch_sql(spark, data):
    assert_same_rows(
        streaming.airframe_days(spark, data.dir), data.sql("adsb/airframe_days")
    )


def test_incremental_append_matches_full_rebuild_sql(spark, awkward):
    assert_same_rows(
        adsb.append_by_parts(spark, awkward.dir), awkward.sql("adsb/extended_release")
    )
    assert_same_rows(
        registry.indexed_release(spark, awkward.dir),
        awkward.sql("registry/merged_history"),
    )


def test_fingerprints_match_iff_content_matches(spark, data):
    result = registry.fingerprints(spark, data.dir).toArrow()
    assert_same_rows(
        result.drop_columns("fingerprint"), data.sql("registry/repeated_content")
    )
    pairs = set(zip(result["fingerprint"].to_pylist(), result["first_pos"].to_pylist()))
    assert (
        len(pairs)
        == len(result["fingerprint"].unique())
        == len(result["first_pos"].unique())
    )
