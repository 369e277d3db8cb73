"""Exactly-once writes for non-transactional formats.

Spark writes a load's files to a staging directory. A commit marker then records that they are
complete, and they are renamed into the table. A load that fails before the marker is written adds
nothing to the table. One that fails afterwards is rolled forward by the table's next load, without
being rewritten. Until then, reading the table raises an error.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import NamedTuple

from quayload.errors import InvalidJob
from quayload.storage import ScratchFolder, Storage, holds_data, join_path

RENAMES_PER_THREAD = 8
RENAME_THREADS = 32

# A commit marker is an empty file named <state>.<staging directory name>.<load id>.
_REPLACING_MARKER = "_REPLACING"
_COMMITTING_MARKER = "_LANDING"
_COMMITTED_MARKER = "_LANDED"


def new_load_id() -> str:
    """Generate a unique, time-sortable load ID."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Load:
    """Identifies a single write. Each writer (e.g. a stream or inbox) runs one load at a time."""

    writer: str
    id: str = field(default_factory=new_load_id)

    def __post_init__(self):
        for name in (self.writer, self.id):
            if not re.fullmatch(r"\w[\w.-]*", name):
                raise InvalidJob(
                    f"{name!r} cannot name a load: use letters, digits, '.' and '-'"
                )


class _CommitRecord(NamedTuple):
    state: str
    staged_name: str
    load_id: str


class StagingArea:
    """A per-writer directory holding the in-progress load and the latest commit marker.

    Both callbacks receive the staging path and must be idempotent. ``clear_target`` deletes the
    data being overwritten, and ``before_publish`` runs before the staged files are moved.
    """

    def __init__(
        self,
        storage: Storage,
        folder: str,
        data_path: str,
        clear_target: Callable[[str], None],
        before_publish: Callable[[str], None],
    ):
        self._storage = storage
        self._folder = folder
        self._data_path = data_path
        self._make_room = clear_target
        self._announce = before_publish

    @contextmanager
    def attempt(self, load_id: str, overwrite: bool) -> Iterator[str]:
        """Yield a new staging directory, and commit its files only if the block succeeds."""
        staging_dir = ScratchFolder(self._storage, self._folder)
        try:
            yield staging_dir.path
        except Exception:
            staging_dir.remove()
            raise
        self._issue(
            _CommitRecord(
                _REPLACING_MARKER if overwrite else _COMMITTING_MARKER,
                staging_dir.name,
                load_id,
            )
        )
        self.finish()
        staging_dir.remove()

    def acknowledge(self, load_id: str) -> None:
        """Mark a load that was written directly to the table as committed."""
        self._issue(_CommitRecord(_COMMITTED_MARKER, "none", load_id))

    def finish(self) -> str | None:
        """Finish committing the last recorded load and return its ID. Each step is idempotent."""
        commit = self._receipt()
        if commit is None:
            return None
        staging_path = join_path(self._folder, commit.staged_name)
        if commit.state == _REPLACING_MARKER:
            self._make_room(staging_path)
            self._issue(commit._replace(state=_COMMITTING_MARKER))
        if commit.state != _COMMITTED_MARKER:
            self._announce(staging_path)
            self._publish(staging_path)
            self._issue(commit._replace(state=_COMMITTED_MARKER))
        return commit.load_id

    def is_unfinished(self) -> bool:
        """Return whether the last recorded load may be only partially committed."""
        commit = self._receipt()
        return commit is not None and commit.state != _COMMITTED_MARKER

    def _receipt(self) -> _CommitRecord | None:
        for name in self._storage.children(self._folder):
            if name.startswith(
                (_REPLACING_MARKER, _COMMITTING_MARKER, _COMMITTED_MARKER)
            ):
                return _CommitRecord(*name.split(".", 2))
        return None

    def _issue(self, commit: _CommitRecord) -> None:
        previous = self._receipt()
        path = join_path(self._folder, ".".join(commit))
        if previous is None:
            self._storage.write_text(path)
        else:
            self._storage.rename(join_path(self._folder, ".".join(previous)), path)

    def _publish(self, staging_path: str) -> None:
        """Move staged data into the table with one rename per file or new partition, like Spark."""
        moves = list(self._moves(staging_path, self._data_path))
        num_threads = min(RENAME_THREADS, len(moves) // RENAMES_PER_THREAD + 1)
        with ThreadPoolExecutor(num_threads) as pool:
            for future in [pool.submit(self._storage.rename, *move) for move in moves]:
                future.result()

    def _moves(self, source_dir: str, target_dir: str) -> Iterator[tuple[str, str]]:
        for name in filter(holds_data, self._storage.children(source_dir)):
            source = join_path(source_dir, name)
            destination = join_path(target_dir, name)
            partition_exists = "=" in name and self._storage.exists(destination)
            if partition_exists:
                yield from self._moves(source, destination)
            else:
                yield source, destination
