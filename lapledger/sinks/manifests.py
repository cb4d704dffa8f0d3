"""Versioned manifests that describe the contents of a table or a group of tables."""

import json
import uuid

from lapledger.filesystem import FileSystem


class ManifestStore:
    """Stores one small JSON file per version in a folder tree with two version digits per level.

    A lookup lists at most 100 entries per level, regardless of the number of versions.
    """

    _LEVELS = 5

    def __init__(self, files: FileSystem, root: str):
        self._files = files
        self._root = root

    def add(self, manifest: dict) -> None:
        """Write a manifest to a temporary file, then rename it to avoid partial reads."""
        *folders, name = self._steps(manifest["version"])
        folder = "/".join([self._root, *folders])
        temp_path = f"{folder}/_incoming-{uuid.uuid4().hex}"
        self._files.write_new(temp_path, json.dumps(manifest))
        self._files.move(temp_path, f"{folder}/{name}")

    def latest(self, before: int | None = None) -> dict:
        """Return the latest manifest, optionally before a version, or `{}` if there is none."""
        if before == 0:
            return {}
        path = self._last_up_to(
            self._root, self._steps((before or 100**self._LEVELS) - 1)
        )
        return json.loads(self._files.read_text(path)) if path else {}

    def _last_up_to(self, path: str, upper_bound: list[str]) -> str | None:
        if not upper_bound:
            return path
        for name in reversed(self._files.names(path)):
            if not name.startswith(("_", ".")) and int(name) <= int(upper_bound[0]):
                rest = (
                    upper_bound[1:]
                    if name == upper_bound[0]
                    else ["99"] * len(upper_bound[1:])
                )
                if manifest_path := self._last_up_to(f"{path}/{name}", rest):
                    return manifest_path
        return None

    def _steps(self, version: int) -> list[str]:
        return [
            f"{version // 100**level % 100:02d}"
            for level in reversed(range(self._LEVELS))
        ]
