"""Versioned manifest files that list the Parquet folders in a table."""

import json
from dataclasses import asdict, dataclass, field, replace

from streamtable.sources.files import Folder


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. Each is a full snapshot, so only the latest is needed."""

    layout: str
    version: int = 0
    folders: list[str] = field(default_factory=list)
    retired: list[str] = field(default_factory=list)
    batches: dict[str, dict] = field(default_factory=dict)
    properties: dict[str, int] = field(default_factory=dict)


class ManifestLog:
    """The commit log under ``root``, initialized with an empty manifest if none exists."""

    def __init__(self, root: Folder, layout: str):
        self._root = root
        latest_path = root.last_match("_manifest/*.json")
        if latest_path is None:
            self._save(Manifest(layout))
        self._known = self._load(latest_path or _get_manifest_path(0))
        if self._known.layout != layout:
            raise ValueError(
                f"{root.path} holds a table of another layout: {self._known.layout}"
            )

    def latest(self) -> Manifest:
        """Return the latest manifest, including commits from other jobs."""
        while self._root.exists(
            next_path := _get_manifest_path(self._known.version + 1)
        ):
            self._known = self._load(next_path)
        return self._known

    def advance(self, manifest: Manifest) -> None:
        """Commit ``manifest`` with its version incremented. Raises if that version exists."""
        if not self._save(replace(manifest, version=manifest.version + 1)):
            raise RuntimeError(f"another job wrote to {self._root.path} meanwhile")

    def _load(self, path: str) -> Manifest:
        return Manifest(**json.loads(self._root.read_text(path)))

    def _save(self, manifest: Manifest) -> bool:
        return self._root.create_text(
            _get_manifest_path(manifest.version), json.dumps(asdict(manifest))
        )


def _get_manifest_path(version: int) -> str:
    return f"_manifest/{version:010d}.json"
