import pytest

from broadsheet.llm.frames import BROADCAST_SETTING


@pytest.fixture
def shuffling_spark(spark):
    """Return a Spark session with broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def corpus(samples) -> str:
    return str(samples / "sf0.01")
