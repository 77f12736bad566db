"""Each job with an exact answer agrees with the SQL that states its result, run in DuckDB."""

import pytest
from tests.sql_check import assert_same_rows


def test_build_features_matches_sql(spark, small):
    from parcelcast.plans import features

    out = features.build_features(spark, small)
    assert out.schema["features"].dataType.simpleString() == "array<double>"
    assert assert_same_rows(out, small, features.BUILD_FEATURES_SQL, digits=6) > 0
