"""Immutable, numbered version folders that become visible only once committed."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from tillcast.sources import files

VERSION_FOLDER_PATTERN = re.compile(r"(?P<number>\d{12})-(?P<kind>[a-z]+)-[0-9a-f]+")
COMMIT_MARKER = "_COMPLETE"
SNAPSHOT = "whole"


class Version(NamedTuple):
    number: int
    kind: str
    path: str


@dataclass(frozen=True)
class VersionStore:
    """A single-writer store of versions under one path.

    Each attempt writes to its own folder and finishes with a commit marker. Nothing is renamed,
    overwritten or deleted, so the protocol is safe on object stores and never affects readers.
    """

    spark: SparkSession
    path: str

    def newest_first(
        self, before: int | None = None, kind: str | None = None
    ) -> Iterator[Version]:
        """Yield the last committed attempt of each version below `before`, newest first."""
        for name in reversed(files.names_in(self.spark, self.path)):
            if not (parts := VERSION_FOLDER_PATTERN.fullmatch(name)):
                continue
            version = Version(
                int(parts["number"]), parts["kind"], f"{self.path}/{name}"
            )
            is_match = (before is None or version.number < before) and kind in (
                None,
                version.kind,
            )
            if is_match and files.exists(self.spark, f"{version.path}/{COMMIT_MARKER}"):
                before = version.number
                yield version

    def latest(
        self, before: int | None = None, kind: str | None = None
    ) -> Version | None:
        return next(self.newest_first(before, kind), None)

    def next_number(self) -> int:
        latest = self.latest()
        return latest.number + 1 if latest else 0

    @contextmanager
    def writing(self, number: int, kind: str = SNAPSHOT) -> Iterator[str]:
        """Yield a new folder path and commit it as version `number` if the block succeeds."""
        prefix = f"{number:012d}-{kind}-"
        attempts = sum(
            name.startswith(prefix) for name in files.names_in(self.spark, self.path)
        )
        folder = f"{self.path}/{prefix}{attempts:04x}{uuid4().hex}"
        yield folder
        files.mark(self.spark, f"{folder}/{COMMIT_MARKER}")
