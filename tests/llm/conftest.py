import pytest


@pytest.fixture
def table(spark):
    """Build a small table: rows and a schema string."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
