"""A single-writer commit protocol for atomic writes to plain files.

Each write goes to a new folder and becomes visible only when a marker file in ``_commits``
references it. Readers never see partial writes, and a micro-batch retried after a crash detects its
existing commit and skips the write. Data files are immutable and never moved, and output from
earlier runs is preserved.

Concurrent writers to a table are rejected on file systems with atomic, non-overwriting renames,
such as HDFS. Object stores offer neither guarantee, so the scheduler must enforce a single writer.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from tallyweir.folders import Folder, OwnedFolder

# Folders that this process wrote and may later delete, by table. Tracked at module level so that
# cleanup continues when a stream is restarted within the same process.
_own_writes: dict[str, dict[int, OwnedFolder]] = {}


class CommitLog:
    """A log of committed writes of one ``kind`` under a folder, with consecutive IDs from 0."""

    def __init__(self, root: Folder, kind: str, frees: bool = False):
        self.root = root
        self.kind = kind
        self._markers = root / "_commits"
        self._known: dict[int, dict] = {}
        self._own = _own_writes.setdefault(root.path, {}) if frees else None

    def __contains__(self, commit_id: int) -> bool:
        return (
            commit_id in self._known or (self._markers / self._name(commit_id)).exists()
        )

    def next_number(self) -> int:
        """Return the next commit ID, using exponential search to avoid listing all markers."""
        upper_bound = 1
        while upper_bound - 1 in self:
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, upper_bound // 2, key=lambda n: n not in self
        )

    def folder_name(self, commit_id: int) -> str:
        """Return the name of a commit's data folder."""
        return self._marker(commit_id)["folder"]

    def path(self, commit_id: int) -> str:
        return (self.root / self.folder_name(commit_id)).path

    def note(self, commit_id: int) -> dict:
        """Return the metadata stored with a commit."""
        return self._marker(commit_id)["note"]

    @contextmanager
    def writing(self, commit_id: int, note: dict) -> Iterator[Folder]:
        """Yield a new data folder and commit it, with ``note`` as metadata, on success."""
        folder = OwnedFolder(self.root, self._name(commit_id))
        yield folder
        if self._own is not None:
            self._own[commit_id] = folder
        marker = {"folder": folder.name, "note": note}
        self._markers.write_json(self._name(commit_id), marker)
        self._known = {commit_id: marker}

    def remove_own_except(self, retained_ids: Collection[int]) -> None:
        """Delete the data folders written by this process, except those of ``retained_ids``."""
        for commit_id in self._own.keys() - retained_ids:
            self._own.pop(commit_id).remove()

    def remove_from_own(self, commit_id: int, subfolder: str) -> None:
        """Delete a subfolder of a commit's data folder if this process wrote it."""
        if commit_id in self._own:
            self._own[commit_id].remove(subfolder)

    def number_of(self, folder_name: str) -> int:
        """Parse the commit ID from a data folder name."""
        return int(folder_name.split("-")[1])

    def _name(self, commit_id: int) -> str:
        return f"{self.kind}-{commit_id:010d}"

    def _marker(self, commit_id: int) -> dict:
        if commit_id not in self._known:
            self._known[commit_id] = self._markers.read_json(self._name(commit_id))
        return self._known[commit_id]
