"""Directory operations through the Hadoop FileSystem API, for local disk, HDFS and object stores."""

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory path that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def fingerprint(self) -> str:
        """Return a digest, computed from a single listing, that changes when files are added or all are replaced."""
        entries = self._file_system.listStatus(self._location)
        first_entry = (
            (entries[0].getPath().getName(), entries[0].getModificationTime())
            if len(entries)
            else None
        )
        return hashlib.sha256(repr((len(entries), first_entry)).encode()).hexdigest()[
            :16
        ]

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
        return self._file_system.makeQualified(self._location).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        if not self._file_system.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")

    def hand_over(self, pattern: str, target: "Folder") -> None:
        """Move files matching a glob under this directory to ``target``, preserving their relative paths."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus(
            Folder(self._spark, f"{_escape_glob(self.path)}/{pattern}")._location
        )
        for source in (match.getPath() for match in matches or ()):
            destination = (
                target / "/".join(source.toString().split("/")[-depth:])
            )._location
            self._file_system.mkdirs(destination.getParent())
            if not self._file_system.rename(source, destination):
                raise OSError(
                    f"cannot move {source.toString()} to {destination.toString()}"
                )

    def create_child(self, name: str) -> "OwnedFolder":
        """Create a subdirectory that must not already exist. Only directories created this way can be removed."""
        return OwnedFolder(self._spark, (self / name).path)


class OwnedFolder(Folder):
    """A directory that this process created and can therefore safely remove."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.create()

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)


def count_input_files(df: DataFrame) -> int:
    """Return ``len(df.inputFiles())`` without fetching each file name from the JVM."""
    return len(df._jdf.inputFiles())


def literal_glob(path: str) -> str:
    """Return a glob that matches only ``path``. File stream sources accept a single file only in this form."""
    parent, separator, name = _escape_glob(path).rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def _escape_glob(path: str) -> str:
    return re.sub(
        r"[\\*?\[\]{},]", lambda match: "\\" + match.group(), path.rstrip("/")
    )
