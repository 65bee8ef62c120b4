"""Path utilities for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import copy
import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

GLOB_CHARACTERS = re.compile(r"([\\{}\[\]*?])")


def escape_glob(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return GLOB_CHARACTERS.sub(r"\\\1", path)


class LakePath:
    """A fully qualified file or directory path, with file system operations that Spark does not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._uri = self._fs.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self._uri

    def __repr__(self) -> str:
        return f"LakePath({self._uri!r})"

    def __truediv__(self, name: str) -> LakePath:
        return self._at(f"{self._uri.rstrip('/')}/{name}")

    def _at(self, uri: str) -> LakePath:
        new_path = copy.copy(self)
        new_path._uri = uri
        return new_path

    @property
    def _hadoop(self):
        return self._path_class(self._uri)

    @property
    def name(self) -> str:
        return self._uri.rpartition("/")[2]

    @property
    def parent(self) -> LakePath:
        return self._at(self._hadoop.getParent().toString())

    def holds(self, other: LakePath | str) -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other}/".startswith(f"{self._uri.rstrip('/')}/")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._hadoop)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop).getLength()

    def file_version(self) -> tuple[int, int] | None:
        """Return the file's modification time and length, which change on rewrite, or None for a directory."""
        status = self._fs.getFileStatus(self._hadoop)
        return (
            (status.getModificationTime(), status.getLen()) if status.isFile() else None
        )

    def glob(self, pattern: str) -> list[LakePath]:
        """Return the paths under this directory that match ``pattern``, sorted by name."""
        statuses = self._fs.globStatus(
            self._path_class(f"{escape_glob(self._uri)}/{pattern}")
        )
        return [self._at(status.getPath().toString()) for status in statuses or ()]

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._hadoop):
            raise OSError(f"cannot create folder {self}")

    def read_text(self) -> str:
        """Read a small text file, such as model metadata."""
        stream = self._fs.open(self._hadoop)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file. Fails if it exists."""
        stream = self._fs.create(self._hadoop, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: LakePath) -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not target.parent.exists():
            target.parent.make_folder()
        if not self._fs.rename(self._hadoop, target._hadoop):
            raise OSError(f"cannot move {self} to {target}")

    def can_relink(self) -> bool:
        """Return whether files in this directory can be concatenated without copying data."""
        supports_concat = self._fs.hasPathCapability(
            self._hadoop, "fs.capability.paths.concat"
        )
        return (
            supports_concat and not self._fs.getFileStatus(self._hadoop).isEncrypted()
        )

    def relink_from(self, part_files: Sequence[LakePath]) -> None:
        """Create this file by concatenating non-empty ``part_files`` from the same directory, which removes them."""
        # File systems differ on whether concat preserves the target's contents, so start with an empty file.
        self.write_text("")
        sources = self._jvm.java.lang.reflect.Array.newInstance(
            self._hadoop.getClass(), len(part_files)
        )
        for index, part_file in enumerate(part_files):
            sources[index] = part_file._hadoop
        self._fs.concat(self._hadoop, sources)


class OwnedFolder:
    """A directory created by the current run. This is the only kind of path the library ever deletes."""

    def __init__(self, path: LakePath):
        if path.exists():
            raise FileExistsError(f"{path} already exists")
        path.make_folder()
        self.path = path

    def move_to(self, target: LakePath) -> None:
        self.path.move_to(target)
        self.path = target

    def remove(self) -> None:
        self.path._fs.delete(self.path._hadoop, True)
