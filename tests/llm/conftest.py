import pytest


@pytest.fixture
def rows(spark):
    """Small tables from a schema string and tuples."""
    return lambda schema, *tuples: spark.createDataFrame(list(tuples), schema)
