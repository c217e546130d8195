from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyworks.operators import skew
from tests.llm.made_up import write_corpus


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture
def as_if_huge(
    spark: SparkSession, everything_is_hot: None, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Force small inputs through the large-scale code paths, including non-broadcast lookups."""
    monkeypatch.setattr(skew, "BROADCAST_CELLS", -1)
    yield
