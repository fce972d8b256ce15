"""The library and its tests stand alone: they import neither the entry module nor the timing
and staging folder, and library code names no data folder (paths come in as arguments)."""

from __future__ import annotations

import pathlib
import re

REPO = pathlib.Path(__file__).resolve().parent.parent


def sources(folder: str):
    return sorted((REPO / folder).rglob("*.py"))


def test_no_imports_of_entry_or_check_folders():
    pattern = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.M)
    for path in sources("ledgerline") + sources("tests"):
        assert not pattern.search(path.read_text(encoding="utf-8")), path


def test_library_names_no_data_folder():
    pattern = re.compile(r"testdata|sf0\.0|/srv/")
    for path in sources("ledgerline"):
        assert not pattern.search(path.read_text(encoding="utf-8")), path
