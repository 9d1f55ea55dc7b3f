"""Atomic replacement of output folders.

Overwriting a folder in place loses the old output if the job fails mid-write. New output is
therefore written to a separate folder and committed by writing a small versioned manifest last.
In-flight readers keep their files. Only one job at a time may publish to a path.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from einklang.storage.folders import Folder


class Release(NamedTuple):
    """A snapshot of an output: its data folders and, for a table, its schema DDL and key."""

    folders: Sequence[str]
    schema: str | None = None
    key: Sequence[str] = ()


class Releases:
    """The version history of one output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._notes = Folder(spark, f"{path}/_releases")

    def new_folder(self) -> str:
        """Return a unique output path that is not visible to readers until it is published."""
        return f"{self.path}/data-{uuid4().hex[:12]}"

    def publish(self, release: Release) -> None:
        """Commit a fully written release as the current version."""
        names = [folder.rpartition("/")[2] for folder in release.folders]
        manifest = json.dumps(release._replace(folders=names)._asdict())
        self._notes.add_text(f"{self.version() + 1:08d}.json", manifest)

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a new folder path and publish it if the block exits without an error."""
        folder = self.new_folder()
        yield folder
        self.publish(Release([folder]))

    def exists(self) -> bool:
        """Whether anything has been published."""
        return self.version() > 0

    def current(self) -> Release:
        """Return the latest published release."""
        version = self.version()
        if not version:
            raise FileNotFoundError(f"nothing has been published to {self.path}")
        return self.numbered(version)

    def numbered(self, version: int) -> Release:
        """Return the release at the given :meth:`version`."""
        release = Release(**json.loads(self._notes.read_text(f"{version:08d}.json")))
        return release._replace(
            folders=[f"{self.path}/{name}" for name in release.folders]
        )

    def current_folder(self) -> str:
        """Return the folder most recently written through :meth:`publishing`."""
        return self.current().folders[0]

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders for a retention policy to clean up."""
        in_use = self.current().folders if self.exists() else ()
        names = Folder(self.spark, self.path).names()
        folders = [f"{self.path}/{name}" for name in names if name.startswith("data-")]
        return [folder for folder in folders if folder not in in_use]

    def version(self) -> int:
        """Return the latest version number, or 0 if nothing has been published."""
        manifests = (name for name in self._notes.names() if name.endswith(".json"))
        return max((int(name.removesuffix(".json")) for name in manifests), default=0)
