"""The not-null check on hand-made reports."""

import pytest

from brume.operators.quality import assert_not_null, check_not_null

SCHEMA = "timestamp timestamp, temp_f double"


def test_a_missing_value_in_a_required_column_raises(spark):
    reports = spark.sql("SELECT TIMESTAMP '2024-01-01' AS timestamp, CAST(v AS double) AS temp_f FROM VALUES (50), (NULL), (NULL) AS t(v)")
    assert {r["column_name"]: r["violations"] for r in check_not_null(reports).collect()} == {"timestamp": 0, "temp_f": 2}
    with pytest.raises(AssertionError, match="temp_f"):
        assert_not_null(reports)


def test_complete_and_empty_tables_pass(spark):
    assert_not_null(spark.sql("SELECT TIMESTAMP '2024-01-01' AS timestamp, 50.0D AS temp_f"))
    assert_not_null(spark.createDataFrame([], SCHEMA))
