"""Test that a store's manifest remains discoverable while old versions are deleted."""

import shutil
from pathlib import Path

import pytest

from gustline.sources.files import Folder


def _list_manifest_versions(path: Path) -> set[int]:
    return {int(file.stem) for file in path.glob("_manifest/*.json")}


def test_publish_does_not_overwrite_or_leave_temp_files(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    assert [folder.publish("name", text) for text in ("first", "second")] == [
        True,
        False,
    ]
    assert folder.read("name") == "first" and not list(tmp_path.glob("*.draft"))
