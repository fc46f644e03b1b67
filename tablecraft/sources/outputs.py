"""Output folders that are updated through atomic, numbered commits.

Spark's overwrite mode deletes the old output before the new one exists. Instead, each run writes
a new subfolder and adds a commit marker last, and readers ignore subfolders without a marker. An
interrupted run therefore leaves the previous output visible, and a rerun replaces it without
duplicating rows. Nothing is renamed or deleted, so this is as safe on an object store as on HDFS.
Concurrent writers to the same folder are not supported.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tablecraft.files import Location, write_table

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_NAME_PATTERN = re.compile(r"(\d{8,})-(full|delta)-([0-9a-f]+)")
_CONCURRENT_JOBS = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


@dataclass(frozen=True)
class Commit:
    """A set of named tables that are published atomically.

    A full commit supersedes all earlier commits; a delta commit adds to them.
    """

    spark: SparkSession
    folder: str
    number: int
    full: bool
    token: str

    @property
    def name(self) -> str:
        """The commit's subfolder name; the token prevents collisions with aborted attempts."""
        return f"{self.number:08d}-{'full' if self.full else 'delta'}-{self.token}"

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def location(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.path}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read the named Parquet table."""
        return self.spark.read.parquet(self.location(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back."""
        return write_table(df, self.location(name))

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, and read them back."""

        def make_writer(name: str) -> Callable[[], DataFrame]:
            return lambda: self.write(name, builders[name]())

        return run_concurrently(
            self.spark, {name: make_writer(name) for name in builders}
        )


@dataclass(frozen=True)
class OutputFolder:
    """The output location of a job."""

    spark: SparkSession
    path: str

    def current(self) -> list[Commit]:
        """Return the active commits, oldest first: the latest full commit and subsequent deltas."""
        folder = Location(self.spark, self.path)
        active_commits = []
        for attempt in self._attempts():
            if (folder / attempt.name / _COMMIT_MARKER).exists():
                active_commits.append(attempt)
                if attempt.full:
                    break
        return active_commits[::-1]

    def obsolete(self) -> list[str]:
        """Return the paths of superseded and aborted commits, which the owner may delete."""
        active_commits = self.current()
        latest_number = active_commits[-1].number if active_commits else 0
        older_attempts = (
            attempt for attempt in self._attempts() if attempt.number < latest_number
        )
        return [
            attempt.path for attempt in older_attempts if attempt not in active_commits
        ]

    def latest(self) -> Commit:
        """Return the latest completed commit."""
        return self._required()[-1]

    def locations(self, name: str) -> list[str]:
        """Return the path of the named output in each active commit."""
        return [commit.location(name) for commit in self._required()]

    def read(self, name: str) -> DataFrame:
        """Read the named Parquet table across all active commits."""
        return self.spark.read.parquet(*self.locations(name))

    @contextmanager
    def commit(
        self, *, full: bool = True, number: int | None = None
    ) -> Iterator[Commit]:
        """Open the next commit and publish it if the block exits without an exception."""
        if number is None:
            number = max((commit.number + 1 for commit in self.current()), default=0)
        commit = Commit(
            self.spark, self.path, number, full, token=uuid.uuid4().hex[:12]
        )
        yield commit
        Location(self.spark, commit.location(_COMMIT_MARKER)).touch()

    def _attempts(self) -> list[Commit]:
        """List all commit attempts, including incomplete ones, newest first."""
        names = Location(self.spark, self.path).names()
        parsed_names = (
            match.groups()
            for match in map(_COMMIT_NAME_PATTERN.fullmatch, names)
            if match
        )
        attempts = (
            Commit(self.spark, self.path, int(number), commit_type == "full", token)
            for number, commit_type, token in parsed_names
        )
        return sorted(
            attempts, key=lambda attempt: (attempt.number, attempt.full), reverse=True
        )

    def _required(self) -> list[Commit]:
        commits = self.current()
        if not commits:
            raise FileNotFoundError(f"no complete output in {self.path}")
        return commits
