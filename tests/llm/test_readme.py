from __future__ import annotations

import re
from pathlib import Path

from lakecourier import llm
from lakecourier.llm import tables


def test_readme_example_runs(spark, given_tables):
    readme = Path(llm.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"(?s)```python\n(.*?)```", readme)
    input_dfs = {
        name: tables.load(spark, given_tables, name) for name in ("documents", "labels")
    }
    exec(
        example,
        namespace := {"docs": input_dfs["documents"], "labels": input_dfs["labels"]},
    )
    assert {row.shard for row in namespace["mix"].collect()} == {0, 1, 2, 3}
