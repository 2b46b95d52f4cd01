"""Table and configuration fixtures shared by the corpus tests."""

from collections.abc import Iterator

import pytest

from boretrace.llm.bounds import BROADCAST_ROWS_SETTING
from tests.llm.corpus import SCHEMAS, write_tables


@pytest.fixture(scope="session")
def no_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory in which every corpus table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("no-corpus"), **dict.fromkeys(SCHEMAS, ())
    )


@pytest.fixture
def salted_joins(spark) -> Iterator[None]:
    """Treat every table as too large to broadcast."""
    spark.conf.set(BROADCAST_ROWS_SETTING, "0")
    yield
    spark.conf.unset(BROADCAST_ROWS_SETTING)
