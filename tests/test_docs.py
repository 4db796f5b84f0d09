"""Test that the documentation stays in sync with the code."""

import re
from pathlib import Path

from minutemill.plans.catalog import all_queries
from tests import golden
from tests.support import create_logs_df

ROOT = Path(__file__).parent.parent


def test_all_queries_are_documented():
    documented = re.findall(
        r"^\| `(\w+)` \|", (ROOT / "docs" / "queries.md").read_text(), re.MULTILINE
    )

    assert all_queries().keys() <= set(documented)


def test_readme_example_runs(spark, capsys):
    example = re.search(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )[1]

    exec(example, {"logs": create_logs_df(spark, golden.PAYLOADS)})

    assert "bytes,phn=h1" in capsys.readouterr().out
