import pytest

from tests.conftest import sample_tables


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_tables("sf0.001")
