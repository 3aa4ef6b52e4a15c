import os
from pathlib import Path

import pytest

from ridetrace.session import build_session
from tests import odd_town
from tests.building import LARGE_SCALE_SETTINGS, settings

# On a few hundred rows, code generation costs more time than it saves.
NO_CODEGEN_SETTINGS = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    local_settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(
        "ridetrace tests", {**local_settings, **NO_CODEGEN_SETTINGS}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_town.write(tmp_path_factory.mktemp("odd-town"))


@pytest.fixture
def as_at_scale(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield
