import pytest

from ridetrace.llm.queries import multilingual_tokenizer
from tests.building import settings

# Use a few partitions and tiny Arrow batches so that small tables hit the same partition and
# batch boundaries as large ones.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.leafNodeDefaultParallelism": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


@pytest.fixture(scope="package")
def spark(spark):
    with settings(spark, SMALL_PARTITION_SETTINGS):
        yield spark


@pytest.fixture(scope="package")
def tokenizer():
    return multilingual_tokenizer()
