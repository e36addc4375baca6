"""Basic file operations for any file system Spark can read."""

import shutil
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path
from typing import Self

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Folder(ABC):
    """A folder path that may not exist yet. `folder / name` returns a child path."""

    spark: SparkSession
    path: str

    @staticmethod
    def at(spark: SparkSession, path: str) -> "Folder":
        """Return a `Folder` for `path` on the file system Spark resolves it to."""
        path = str(path).rstrip("/")
        is_mounted = path.startswith("/") and spark._jsc.hadoopConfiguration().get(
            "fs.defaultFS"
        ).startswith("file:")
        return MountedFolder(spark, path) if is_mounted else HadoopFolder(spark, path)

    def __truediv__(self, name: str) -> Self:
        return replace(self, path=f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def new_child(self, prefix: str) -> Self:
        """Return a uniquely named subfolder without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Self]:
        """Create a unique subfolder and delete it when the `with` block exits. No other folder is ever deleted."""
        child = self.new_child(prefix)
        child.create()
        try:
            yield child
        finally:
            child._remove()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, excluding hidden ones."""
        return (
            sorted(name for name in self._list() if not name.startswith((".", "_")))
            if self.exists()
            else []
        )

    def write_text(self, name: str, text: str) -> None:
        """Create or replace a file atomically, so readers never see a partial write."""
        self.create()
        temp_file = self.new_child("_draft")
        temp_file._write_bytes(text.encode())
        temp_file._rename(self / name)

    def read_text(self, name: str) -> str:
        return (self / name)._read_bytes().decode()

    def write_parquet(self, df: DataFrame, *partition_by: str) -> None:
        """Append `df` to the folder as Parquet."""
        self.create()
        df.write.parquet(self.path, mode="append", partitionBy=[*partition_by] or None)

    def read_parquet(self, schema: StructType) -> DataFrame:
        """Read the folder as Parquet. An explicit schema avoids a schema inference job and supports empty folders."""
        return self.spark.read.schema(schema).parquet(self.path)

    def move_to(self, target: Self) -> None:
        if target.exists():
            raise FileExistsError(target.path)
        self._rename(target)

    def require_shared(self) -> None:
        """Raise `OSError` unless an executor can read a file that the driver writes to the folder.

        Writes to executor-local paths would succeed but produce tables that read as empty.
        """
        with self.temporary_child("probe") as probe:
            probe.write_text("note", probe.name)
            try:
                is_shared = self.spark.read.text(probe.path).collect() == [
                    (probe.name,)
                ]
            except (Py4JJavaError, PySparkException) as error:
                raise OSError(
                    f"executors cannot read {self.path}; name a folder that they all share"
                ) from error
        if not is_shared:
            raise OSError(
                f"executors do not see the files in {self.path}; name a folder that they all share"
            )

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def create(self) -> None: ...

    @abstractmethod
    def _list(self) -> list[str]: ...

    @abstractmethod
    def _read_bytes(self) -> bytes: ...

    @abstractmethod
    def _write_bytes(self, content: bytes) -> None: ...

    @abstractmethod
    def _rename(self, target: Self) -> None: ...

    @abstractmethod
    def _remove(self) -> None: ...


class MountedFolder(Folder):
    """A folder on a local or network-mounted disk."""

    def exists(self) -> bool:
        return Path(self.path).exists()

    def create(self) -> None:
        Path(self.path).mkdir(parents=True, exist_ok=True)

    def _list(self) -> list[str]:
        return [entry.name for entry in Path(self.path).iterdir()]

    def _read_bytes(self) -> bytes:
        return Path(self.path).read_bytes()

    def _write_bytes(self, content: bytes) -> None:
        Path(self.path).write_bytes(content)

    def _rename(self, target: Self) -> None:
        Path(self.path).rename(target.path)

    def _remove(self) -> None:
        shutil.rmtree(self.path, ignore_errors=True)


class HadoopFolder(Folder):
    """A folder on HDFS or in an object store, accessed with the cluster's connectors and credentials."""

    @cached_property
    def _location(self) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._location.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def _list(self) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        ]

    def _read_bytes(self) -> bytes:
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def _write_bytes(self, content: bytes) -> None:
        stream = self._files.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _rename(self, target: Self) -> None:
        if target.exists():
            # Only Hadoop's FileContext API can overwrite an existing file on rename.
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            rename_options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            rename_options[0] = hadoop.Options.Rename.OVERWRITE
            file_context = hadoop.FileContext.getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            file_context.rename(self._location, target._location, rename_options)
        elif not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def _remove(self) -> None:
        self._files.delete(self._location, True)
