import os

import pytest

from resaleworks.runtime import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            # Retry failed tasks once to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data():
    """Return the path to a dataset with enough sales to evaluate model quality."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data():
    """Return the path to a small dataset for testing job behaviour."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
