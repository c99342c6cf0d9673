import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs; its texts are made up for the tests."""

    def build(pairs, **extra):
        frame = spark.createDataFrame(pairs, "doc_id bigint, text string")
        return frame.select("*", *[F.lit(v).alias(k) for k, v in extra.items()])

    return build
