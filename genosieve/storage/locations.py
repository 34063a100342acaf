"""File and directory operations on any file system accessible to Spark."""

import re
import uuid
from functools import cached_property

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> "Location":
        """Return the location of the named entry in this directory."""
        return Location(self.spark, f"{self.path}/{name}")

    def mounted_path(self) -> str | None:
        """Return the absolute local path, or None if the storage is only accessible through Hadoop."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        """Return whether the path exists or, for a glob pattern, has any matches."""
        return self._files.exists(self._path) or bool(
            self._files.globStatus(self._path)
        )

    def matches(self, files_only: bool = False) -> list[str]:
        """Return the URIs matching this glob pattern."""
        entries = self._files.globStatus(self._path) or ()
        return [
            entry.getPath().toUri().toString()
            for entry in entries
            if not files_only or entry.isFile()
        ]

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._files.mkdirs(self._path)

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subdirectory."""
        return OwnFolder(self, prefix)


class OwnFolder(Location):
    """A directory created by the current run, and therefore safe to move or delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def move_to(self, target: Location) -> None:
        """Rename the directory, failing if the target already exists."""
        if self._files.exists(target._path) or not self._files.rename(
            self._path, target._path
        ):
            raise FileExistsError(f"could not move {self.path} to {target.path}")

    def move_file(self, pattern: str, target: str) -> None:
        """Move the single file matching a glob pattern in this directory to `target`, creating parent directories."""
        fs, to_path = self._plain_files, self._path_class
        source = fs.globStatus(to_path(f"{escape_glob(self.path)}/{pattern}"))[
            0
        ].getPath()
        fs.mkdirs(to_path(target.rpartition("/")[0]))
        if fs.exists(destination := to_path(target)) or not fs.rename(
            source, destination
        ):
            raise FileExistsError(f"could not move a file of {self.path} to {target}")

    @cached_property
    def _plain_files(self) -> JavaObject:
        """The raw file system, bypassing local checksum files, whose longer names could exceed the file name limit."""
        has_checksums = is_instance_of(
            self.spark._sc._gateway,
            self._files,
            "org.apache.hadoop.fs.ChecksumFileSystem",
        )
        return self._files.getRawFileSystem() if has_checksums else self._files

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._files.deleteOnExit(self._path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters such as [ and * so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
