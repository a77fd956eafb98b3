import pytest

from rollbook.llm.vocabularies import load_language_vocabulary, load_training_encoder
from tests.support import settings


@pytest.fixture(autouse=True, scope="package")
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that joins shuffle as they would on a cluster."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        },
    ):
        yield


@pytest.fixture(scope="session")
def encoder():
    return load_training_encoder()


@pytest.fixture(scope="session")
def pieces():
    return load_language_vocabulary()
