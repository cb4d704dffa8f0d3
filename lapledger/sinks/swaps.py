"""Crash-safe folder overwrites and appends.

New files are first written to a hidden staging folder. A marker file in `_swaps` then commits the
change: without it nothing has changed, and with it the change will be completed, if necessary by
the next job that opens the folder. The marker's name records the pending step. Every step is
idempotent, even after a partially completed move on an object store. Nothing is deleted.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from lapledger.filesystem import FileSystem

logger = logging.getLogger(__name__)

_RETIRE_OLD, _MOVE_IN = "retire", "enter"
# Prevents recovery from mistaking another thread's in-progress swap for an interrupted one.
_SWAP_LOCK = Lock()


class FolderSwapManager:
    """Manages crash-safe changes to a `parent` folder. Supports only one job at a time."""

    def __init__(self, spark: SparkSession, parent: str):
        self._files = FileSystem(spark, parent)
        self._parent = parent
        self._notes = f"{parent}/_swaps"

    def replacing(self, name: str) -> AbstractContextManager[str]:
        """Yield a staging path that replaces `<parent>/<name>` when the block succeeds.

        The old data is archived under `<parent>/_replaced`, which Spark readers ignore.
        """
        return self._change(_RETIRE_OLD, name)

    def adding(self) -> AbstractContextManager[str]:
        """Yield a staging path whose files are moved into the parent when the block succeeds."""
        return self._change(_MOVE_IN, "")

    def recover(self) -> None:
        """Complete any change that an earlier job committed but did not finish."""
        with _SWAP_LOCK:
            for marker in self._files.names(self._notes):
                if marker.startswith((_RETIRE_OLD, _MOVE_IN)):
                    logger.warning(
                        "finishing an interrupted change to %s", self._parent
                    )
                    step, swap_id, name = marker.split("-", 2)
                    self._finish(step, swap_id, unquote(name))

    @contextmanager
    def _change(self, first_step: str, name: str) -> Iterator[str]:
        self.recover()
        swap_id = uuid.uuid4().hex
        yield self._incoming(swap_id)
        with _SWAP_LOCK:
            self._files.write_new(self._note(first_step, swap_id, name))
            self._finish(first_step, swap_id, name)

    def _finish(self, step: str, swap_id: str, name: str) -> None:
        staging_path = self._incoming(swap_id)
        target = f"{self._parent}/{name}"
        if step == _RETIRE_OLD:
            if self._files.exists(staging_path):
                self._put_away(target, f"{self._parent}/_replaced")
            self._files.move(
                self._note(step, swap_id, name), self._note(_MOVE_IN, swap_id, name)
            )
        self._merge(staging_path, target)
        for leftover in (staging_path, self._note(_MOVE_IN, swap_id, name)):
            self._put_away(leftover, f"{self._notes}/done")

    def _put_away(self, path: str, archive_dir: str) -> None:
        if self._files.exists(path):
            self._files.make_folder(archive_dir)
            self._files.move(
                path, f"{archive_dir}/{path.rpartition('/')[2]}-{uuid.uuid4().hex}"
            )

    def _merge(self, source: str, target: str) -> None:
        """Recursively move missing files to `target`, in a single move if it does not exist."""
        if not self._files.exists(source):
            return
        if not self._files.exists(target):
            self._files.move(source, target)
        elif self._files.file_size(source) is None:
            for name in self._files.names(source):
                self._merge(f"{source}/{name}", f"{target}/{name}")

    def _incoming(self, swap_id: str) -> str:
        return f"{self._parent}/_incoming-{swap_id}"

    def _note(self, step: str, swap_id: str, name: str) -> str:
        return f"{self._notes}/{step}-{swap_id}-{quote(name, safe='=')}"
