import os
import time

import pytest

from cinetally.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def shuffle_files(spark):
    """A function that lists the shuffle files that came since the test began and still take space,
    once no more of them go."""
    def listed():
        manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager()
        names = manager.diskBlockManager().getAllFiles().mkString("\n").split("\n")
        return {name for name in names if "/shuffle_" in name and name.endswith(".data")}

    before = listed()

    def left(wait=10):
        until = time.monotonic() + wait
        while (found := listed() - before) and time.monotonic() < until:
            time.sleep(0.2)
        return found
    return left
