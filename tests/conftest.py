import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nthwise import settings
from tests.helpers import configured
from tests.hostile_tables import write_adversarial_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large, fractional-hour UTC offset to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("hostile")
    write_adversarial_tables(data_dir)
    return data_dir


@pytest.fixture(params=["small", "large"])
def any_scale(request, spark):
    """Run a test twice: with default settings, and with thresholds low enough to force the large-input plans."""
    overrides = {
        settings.WHOLE_GROUP_ROWS.key: 1,
        settings.MAX_BROADCAST_BYTES.key: 0,
        settings.MAX_INLINE_WEIGHTS.key: 0,
    }
    with configured(spark, overrides if request.param == "large" else {}):
        yield request.param
