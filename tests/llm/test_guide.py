"""Smoke test for the example in the `embedmill.llm` README."""

import re
from pathlib import Path

import embedmill.llm


def test_readme_example_runs(spark, sample_tables, tmp_path):
    readme = Path(embedmill.llm.__file__).with_name("README.md").read_text()
    code = re.search(r"```python\n(.*?)```", readme, re.S)[1]
    code = code.replace('"tables/', f'"{sample_tables}/').replace(
        '"work/', f'"{tmp_path}/'
    )
    exec(code, namespace := {"spark": spark})
    assert namespace["stored"].count() == namespace["mixed"].count() > 0
