"""Run the README examples with local folders instead of HDFS and a dry-run store instead of HTTP."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

from lakecourier.jobs import archive
from lakecourier.sources import http
from lakecourier.sources.catalog import load
from lakecourier.sources.dry_run import DryRunStore
from tests.support import to_multiset, make_tree

README = Path(__file__).parents[1] / "README.md"


def test_readme_examples_run(spark, odd, tmp_path, monkeypatch):
    store = DryRunStore(f"{tmp_path}/store")
    for module in (archive, http):
        monkeypatch.setattr(module, "HttpTransport", lambda: store)
    shutil.copy(f"{odd}/store_requests.parquet", make_tree(tmp_path / "logs/store", {}))
    # Dummy credentials for this test.
    namespace = {"access_key": "made-up", "secret_key": "made-up"}
    namespace |= {"spark": spark, "people": load(spark, odd, "people")}

    for example in re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL):
        exec(example.replace("hdfs://nn:8020", f"file:{tmp_path}"), namespace)

    n_partitions = namespace["links"].count()
    assert to_multiset(namespace["receipts"], "outcome", "route") == {
        ("stored", "stream"): n_partitions
    }
    assert store.objects(spark).count() == 2 * n_partitions
    assert not namespace["health"].result().isEmpty()
