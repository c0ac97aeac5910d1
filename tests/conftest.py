import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tillroll.session import session_builder
from tillroll.sources import folders
from tillroll.workspace import SHARED_FOLDER_SETTING

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("tests")
        .master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={temp_dir}")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Europe/London")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "shared"))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the datasets for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Force multiple shuffle partitions and shuffle joins, even for small inputs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that fails a job after it writes its files, just before commit.

    The context manager asserts that the job fails. ``table`` is a substring of the target
    table's path. With ``after_commit``, the failure is injected just after the commit instead.
    """
    create_text = folders.create_text

    @contextmanager
    def inject_failure(table: str = "", *, after_commit: bool = False):
        def create_text_or_fail(spark, path, text):
            if table not in path:
                return create_text(spark, path, text)
            if after_commit:
                create_text(spark, path, text)
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(folders, "create_text", create_text_or_fail)
            yield

    return inject_failure
