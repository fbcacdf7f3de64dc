"""Tests that the README examples run and that every query is documented."""

import re
import shlex
from pathlib import Path

from embedmill.cli import build_parser
from embedmill.plans import get_all_queries
from embedmill.sources.versions import write_table
from embedmill.streaming.vectors import ShardIngestJob
from tests.doubles import make_corpus

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_every_query_is_listed_with_docstring_summary():
    for name, query in get_all_queries().items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in README


def test_python_examples_run(spark, tmp_path):
    write_table(make_corpus(spark), f"{tmp_path}/corpus/table")
    code = "\n".join(re.findall(r"```python\n(.*?)```", README, re.S))
    code = code.replace('"work/', f'"{tmp_path}/').replace(
        "spark = build_session()", ""
    )
    exec(code, {"spark": spark, "__name__": "example"})
    assert ShardIngestJob(spark, f"{tmp_path}/vectors").result().count() == 2 * 130


def test_shell_commands_parse():
    commands = re.findall(r"(?m)^python -m embedmill (.*)", README.replace("\\\n", ""))
    assert len(commands) > 5
    for command in commands:
        build_parser().parse_args(shlex.split(command))
