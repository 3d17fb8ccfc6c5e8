"""A crash-safe commit protocol that updates directories without losing or duplicating data.

Spark's overwrite deletes a directory before moving the new one in. That is fine for data that can
be recomputed, but merges and compactions read the directories they replace. These jobs write to a
staging directory, record the planned renames in a manifest, and only then apply them:

    ROOT/_changes/ID/new/            staged output
    ROOT/_changes/pending.json       rename manifest; once it exists, the change will be completed
    ROOT/_changes/ID/old/            replaced data, kept for rollback
    ROOT/_changes/ID/published.json  commit marker: the manifest, moved here after the last rename

Spark readers skip `_changes`. Each root supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import SparkSession

from hailmark.sources.filesystem import MAX_CONCURRENT_CALLS, Folder

_PENDING_MANIFEST = "_changes/pending.json"
_COMMIT_MARKER = "published.json"
_MOVES_PER_THREAD = 16


class UnfinishedChangeError(RuntimeError):
    """Raised when a table is read while a commit is pending."""


class StagedChange:
    """A staged change under `root`. Write the data to `path`, then call `publish` to commit.

    Jobs that may be retried should pass a stable `change_id` and check `is_published` first.
    """

    def __init__(self, spark: SparkSession, root: str, change_id: str | None = None):
        self.id = change_id or uuid.uuid4().hex
        self._home = f"_changes/{self.id}"
        self._folder = Folder(spark, root)
        self.path = f"{root}/{self._home}/new"
        finish_pending_change(self._folder)

    def is_published(self) -> bool:
        """Return whether a change with this ID has already been committed."""
        return self._folder.exists(f"{self._home}/{_COMMIT_MARKER}")

    def staged(self, rel_path: str = "") -> list[str]:
        """List the entries at `rel_path` in the staging directory."""
        return self._folder.children(f"{self._home}/new/{rel_path}")

    def publish(self, moves: Mapping[str, str | None], part: int | None = None) -> None:
        """Commit the change by moving staged data into place.

        `moves` maps targets under the root to sources under `path`; None removes the target.
        Independent paths may be committed in separate calls, each with its own `part` number.
        """
        temp_path = f"{self._home}/draft.json"
        commit_marker = (
            _COMMIT_MARKER if part is None else f"part-{part}-{_COMMIT_MARKER}"
        )
        manifest = {"home": self._home, "moves": dict(moves), "receipt": commit_marker}
        self._folder.write_text(temp_path, json.dumps(manifest))
        self._folder.move(temp_path, _PENDING_MANIFEST)
        finish_pending_change(self._folder)


def finish_pending_change(folder: Folder) -> None:
    """Apply any remaining renames in the pending manifest. Safe to interrupt and retry."""
    if not folder.exists(_PENDING_MANIFEST):
        return
    manifest = json.loads(folder.read_text(_PENDING_MANIFEST))
    change_dir = manifest["home"]

    def apply_moves(moves: Iterable[tuple[str, str | None]]) -> None:
        for target, source in moves:
            staged_path = None if source is None else f"{change_dir}/new/{source}"
            if staged_path and not folder.exists(staged_path):
                continue
            if folder.exists(target):
                folder.move(target, f"{change_dir}/old/{target}")
            if staged_path:
                folder.move(staged_path, target)

    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        list(
            pool.map(apply_moves, batched(manifest["moves"].items(), _MOVES_PER_THREAD))
        )
    folder.move(_PENDING_MANIFEST, f"{change_dir}/{manifest['receipt']}")


def append_files_idempotently(
    spark: SparkSession, root: str, change_id: str, write_fn: Callable[[str], None]
) -> None:
    """Append the files staged by `write_fn` to the unpartitioned `root`, once per `change_id`."""
    change = StagedChange(spark, root, change_id)
    if not change.is_published():
        write_fn(change.path)
        change.publish({name: name for name in change.staged()})


def require_no_pending_change(folder: Folder) -> None:
    """Raise if a commit is pending, so that readers do not see a partial change."""
    if folder.exists(_PENDING_MANIFEST):
        raise UnfinishedChangeError(
            f"{folder.root} is being changed; if its writer has stopped, run that job again"
        )
