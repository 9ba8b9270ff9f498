"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from holdfast import cli


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text("utf-8")
    assert [name for name in cli.jobs() if f"`{name}`" not in readme] == []
