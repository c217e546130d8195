import io
from collections.abc import Iterator
from types import FunctionType, ModuleType

import pytest
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import SparkSession

from tallyworks.operators import skew
from tallyworks.session import build_session
from tests.odd_rows import make_edge_case_tables, write_dataset
from tests.support import get_dataset_path


class SelfContainedPickler(cloudpickle.Pickler):
    """Rejects library code that is pickled by reference, because executors would have to import it."""

    def persistent_id(self, value: object) -> None:
        if isinstance(
            value, type | FunctionType | ModuleType
        ) and "<locals>" not in getattr(value, "__qualname__", ""):
            module = str(getattr(value, "__module__", value.__name__))
            pickled_by_value = module.startswith(
                tuple(cloudpickle.list_registry_pickle_by_value())
            )
            assert pickled_by_value or not module.startswith(
                "tallyworks"
            ), f"executors would have to import {value}"


@pytest.fixture(autouse=True)
def executors_lack_the_package(monkeypatch: pytest.MonkeyPatch) -> None:
    def dumps(_: CloudPickleSerializer, value: object) -> bytes:
        SelfContainedPickler(buffer := io.BytesIO()).dump(value)
        return buffer.getvalue()

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session in a time zone far from UTC to expose time zone dependencies."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("tests", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_dataset_path("sf0.01")


@pytest.fixture
def everything_is_hot(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Force small inputs through the large-scale code paths: key salting, tiling and no broadcast joins."""
    monkeypatch.setattr(skew, "HOT_FROM_ROWS", 4)
    monkeypatch.setattr(skew, "TILE_SIDE", 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
