"""Track the files written by the current run, which are the only files the library may delete."""

from typing import ClassVar

from barsieve.sources.paths import HadoopPath


class OwnFiles:
    """Context manager that tracks the files of table versions written by this process.

    Pre-existing files and files added later by other writers are never tracked. If ``root_dirs``
    are given, only tables at or below those directories are tracked.
    """

    _recording: ClassVar[list["OwnFiles"]] = []

    def __init__(self, *root_dirs: str) -> None:
        self._prefixes = (
            tuple(f"{root_dir.rstrip('/')}/" for root_dir in root_dirs) or ""
        )
        self._versions: dict[str, list[str]] = {}

    def __enter__(self) -> "OwnFiles":
        self._recording.append(self)
        return self

    def __exit__(self, *_) -> None:
        self._recording.remove(self)

    @classmethod
    def record(cls, version_dir: HadoopPath) -> None:
        """Track a newly written version directory, whether or not the write succeeded."""
        for tracker in tuple(cls._recording):
            if version_dir.path.startswith(tracker._prefixes):
                created_paths = [*(path for path, _ in version_dir.walk()), version_dir]
                tracker._versions[version_dir.uri()] = [
                    path.uri() for path in created_paths
                ]

    def versions(self) -> dict[str, list[str]]:
        """Map each tracked version's URI to its file and directory URIs, children first."""
        return self._versions.copy()

    def forget(self, version_dir: HadoopPath) -> None:
        """Stop tracking a deleted version."""
        self._versions.pop(version_dir.uri(), None)
