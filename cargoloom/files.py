"""File operations not covered by Spark's readers and writers, for any Hadoop file system.

Only `draft`, `scratch`, `until_success` and `VersionRetention` delete paths, and only those created in the same run.
"""

import copy
import json
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Retain an old version until this many newer ones exist, since readers may still be using it.
RETAINED_VERSIONS = 4


class Folder:
    """A folder whose files and subfolders are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        """Return an entry's full path, for use with Spark's readers and writers."""
        return f"{self.path}/{name}"

    def child(self, name: str) -> "Folder":
        """Return a `Folder` for the given subfolder."""
        child = copy.copy(self)
        child.path = self.path_of(name)
        return child

    def ensure_exists(self) -> None:
        """Create the folder if it does not exist."""
        self._file_system.mkdirs(self._entry(""))

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._entry(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match a glob pattern."""
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.globStatus(self._entry(pattern)) or ()
        )

    def size(self, name: str = "") -> int:
        """Return the recursive size in bytes of an entry, or of the whole folder by default."""
        return self._file_system.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._file_system.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        with self.draft() as temp_name:
            with closing(
                self._file_system.create(self._entry(temp_name), False)
            ) as stream:
                stream.write(text.encode())
            self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry atomically. Raise FileExistsError if the target exists."""
        if self.exists(new_name):
            raise FileExistsError(self.path_of(new_name))
        target = self._entry(new_name)
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(self._entry(name), target):
            raise OSError(f"Cannot move {self.path_of(name)} to {new_name}")

    def set_modified(self, name: str, epoch_seconds: int) -> None:
        """Set a file's modification time. Raise OSError if the file system ignores the request."""
        entry = self._entry(name)
        millis = epoch_seconds * 1000
        self._file_system.setTimes(entry, millis, -1)
        if self._file_system.getFileStatus(entry).getModificationTime() != millis:
            raise OSError(
                f"The file system of {self.path} does not keep modification times."
            )

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a temporary name that Spark's readers ignore, and delete anything left at that path on exit."""
        name = f"_draft-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._remove(name)

    @contextmanager
    def until_success(self, prefix: str) -> Iterator["Folder"]:
        """Yield a temporary folder that is deleted on success and retained if the block raises."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        yield self.child(name)
        self._remove(name)

    def scratch(self, prefix: str) -> str:
        """Create an empty temporary folder that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._entry(name))
        self._file_system.deleteOnExit(self._entry(name))
        return self.path_of(name)

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))

    def _remove(self, name: str) -> None:
        self._file_system.delete(self._entry(name), True)


class VersionRetention:
    """A retention policy that keeps only the latest versions. It applies only to versions created in this run."""

    def __init__(self, folder: Folder, kept: int = RETAINED_VERSIONS):
        self._folder = folder
        self._kept = kept
        self._made: deque[str] = deque()

    def add(self, name: str) -> None:
        """Register a newly created version and delete the oldest one if the retention limit is exceeded."""
        if name not in self._made:
            self._made.append(name)
        if len(self._made) > self._kept:
            self._folder._remove(self._made.popleft())


class StateStore:
    """A versioned store for small state. Each update atomically writes a numbered JSON file; the latest is current."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._files = VersionRetention(folder)

    def latest(self) -> tuple[int, dict]:
        """Return the latest version number and its state, or `(0, {})` if nothing has been saved."""
        names = self._folder.matching("*.json")
        if not names:
            return 0, {}
        return int(names[-1].removesuffix(".json")), json.loads(
            self._folder.read_text(names[-1])
        )

    def save(self, version: int, state: dict) -> None:
        """Save a new version. Raise FileExistsError if another writer has saved this version or a later one."""
        name = f"{version:012d}.json"
        if any(
            existing_name >= name for existing_name in self._folder.matching("*.json")
        ):
            raise FileExistsError(f"Another job has gone on in {self._folder.path}")
        self._folder.create_text(name, json.dumps(state))
        self._files.add(name)
