from pathlib import Path

import pytest

from tests.queries.rough_data import write_empty_copy, write_dirty_copy


@pytest.fixture(scope="session")
def rough_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_dirty_copy(data_root / "sf0.01", tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_empty_copy(data_root / "sf0.001", tmp_path_factory.mktemp("empty"))
