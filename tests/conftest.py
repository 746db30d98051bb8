import os
from contextlib import suppress
from pathlib import Path

import pytest

from feedmill.operators import keyed
from feedmill.session import build_session, overridden
from feedmill.sources.lake import Lake, Roots
from tests import odd_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.feedmill.table.parts": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_tables) -> str:
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, Roots.under(str(tmp_path)))


@pytest.fixture
def joined_sales(monkeypatch) -> list:
    """Capture every sales DataFrame passed to ``keyed.lookup`` during the test."""
    original_lookup, captured_dfs = keyed.lookup, []

    def lookup_spy(df, *args):
        if {"customer_id", "sku"} <= set(df.columns):
            captured_dfs.append(df)
        return original_lookup(df, *args)

    monkeypatch.setattr(keyed, "lookup", lookup_spy)
    return captured_dfs


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that measures the shuffle bytes an action writes, with an 8 KB broadcast join threshold."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    def measure(action) -> int:
        existing_files = get_shuffle_file_sizes()
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
            action()
        return sum(
            size
            for file, size in get_shuffle_file_sizes().items()
            if file not in existing_files
        )

    return measure
