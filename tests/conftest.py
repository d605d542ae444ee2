import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from trisketch.session import build_session
    scratch = tempfile.mkdtemp(prefix="trisketch-test-")
    s = build_session("local[4]", app_name="trisketch-tests", shuffle_partitions=4, extra={
        "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": scratch, "spark.local.dir": scratch,
        "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(spark):
    from trisketch.session import shared_dir
    return tempfile.mkdtemp(prefix="case-", dir=shared_dir(spark).removeprefix("file:"))
