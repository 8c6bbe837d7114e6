from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark import cloudpickle

from lakecourier.runtime import scratch
from lakecourier.runtime.session import build_session
from lakecourier.sources import storage, stores
from tests import fake_store, odd_tables, support, tiny_tables

cloudpickle.register_pickle_by_value(support)
cloudpickle.register_pickle_by_value(fake_store)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with task retries and a non-UTC time zone, to expose assumptions about either."""
    settings = {
        "spark.master": "local[4,2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "2g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
    }
    session = build_session("tests", local_cores=4, **settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def own(spark) -> Path:
    """A scratch folder for this run. The library may delete files here, unlike in `tmp_path`."""
    folder = Path(storage.mounted_path(scratch.new_scratch_location(spark, "test")))
    folder.mkdir()
    return folder


@pytest.fixture
def bucket(tmp_path_factory) -> tuple[str, Path]:
    """The URI of an in-process fake bucket and the local folder that backs it."""
    folder = tmp_path_factory.mktemp("store")
    name = f"bucket-{folder.name}"
    (folder / name).mkdir()
    stores.register_connector(name, partial(support.folder_as_store, str(folder)))
    return f"s3a://{name}", folder / name


@pytest.fixture
def store(spark, tmp_path_factory, monkeypatch) -> fake_store.FakeStore:
    """A fake object store. Unlike `bucket`, it also gives the session credentials and a client."""
    object_store = fake_store.FakeStore(tmp_path_factory.mktemp("store"))
    for name, value in fake_store.SETTINGS.items():
        spark.conf.set(f"fs.s3a.bucket.{object_store.name}.{name}", value)
    monkeypatch.setattr(stores, "_connectors", {})
    stores.register_connector(object_store.name, object_store.connect, object_store)
    storage.configure(stores.StoreSettings.of(spark))
    return object_store


@pytest.fixture(params=["steady", "tasks-lost"])
def with_or_without_loss(request, monkeypatch) -> None:
    if request.param == "tasks-lost":
        support.fail_first_task_attempts(monkeypatch)


@pytest.fixture
def with_loss(monkeypatch) -> None:
    support.fail_first_task_attempts(monkeypatch)


@pytest.fixture(scope="session")
def given_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def tiny(tmp_path_factory) -> str:
    return tiny_tables.write(tmp_path_factory.mktemp("tiny"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["given_tables", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
