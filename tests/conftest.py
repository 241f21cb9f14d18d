"""Shared test fixtures."""

from __future__ import annotations

import pytest

from changeweir.sources.paths import SharedPath
from tests import odd_data
from tests.support import get_sample_data_dir, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def folder(spark, tmp_path) -> SharedPath:
    """Return an empty temporary folder for a single test."""
    return SharedPath(spark, tmp_path)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_data.write_tables(
        tmp_path_factory.mktemp("odd"), odd_data.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_data.write_tables(
        tmp_path_factory.mktemp("empty"), odd_data.make_empty_tables()
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrise a test over the sample, edge-case and empty data folders."""
    return request.getfixturevalue(request.param)
