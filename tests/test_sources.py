"""Text readers and sinks: round trips through files the test writes itself."""

import os

import pytest

from quarry.session import local_root


def _write_lines(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))
    return path


def test_only_a_local_session_works_without_a_shared_folder():
    assert local_root("local[8]", "/warehouse") == "/warehouse"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        local_root("spark://host:7077", "/warehouse")
