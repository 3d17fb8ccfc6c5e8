"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

from hailmark.commands import COMMANDS

ROOT = Path(__file__).parents[1]


def test_readme_lists_every_command():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in COMMANDS if f"`{name}`" not in readme] == []
