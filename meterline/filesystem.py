"""Path operations for any storage that Spark supports: local disk, HDFS or an object store."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 1 << 20

_COLLECTIONS = "org.apache.commons.collections4"


class Entry(NamedTuple):
    """Metadata for a file or subdirectory in a directory listing."""

    name: str
    is_folder: bool
    size_bytes: int
    modified_millis: int


class StoragePath:
    """A path resolved through the Hadoop file system for its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        context = spark.sparkContext
        self.path = path
        self._spark = spark
        self._jvm = context._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._filesystem = self._path.getFileSystem(context._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def is_file(self) -> bool:
        return self._filesystem.isFile(self._path)

    def qualified(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._filesystem.makeQualified(self._path).toString()

    def lies_in(self, directory: "StoragePath") -> bool:
        """Return whether this path is `directory` or one of its descendants."""
        return f"{self.qualified()}/".startswith(f"{directory.qualified()}/")

    def children(self) -> Iterator[str]:
        """Iterate over the names in this directory that Spark would read. A missing directory yields nothing."""
        statuses = self._filesystem.listStatus(self._path) if self.exists() else []
        return filter(_is_visible, (status.getPath().getName() for status in statuses))

    def entries(self) -> list[Entry]:
        """Return metadata for the `children`, sorted by name, using a single listing and no per-file requests."""
        if not self.exists():
            return []
        iterator_utils = getattr(self._jvm, f"{_COLLECTIONS}.IteratorUtils")
        statuses = iterator_utils.toList(
            iterator_utils.arrayIterator(self._filesystem.listStatus(self._path))
        )
        columns = [
            self._from_each(
                self._from_each(statuses, "FileStatus", "getPath"), "Path", "getName"
            ),
            *[
                self._from_each(statuses, "FileStatus", get)
                for get in ("isDirectory", "getLen", "getModificationTime")
            ],
        ]
        join = getattr(self._jvm, "org.apache.commons.lang3.StringUtils").join
        rows = zip(*[join(column, "/").split("/") for column in columns], strict=True)
        return sorted(
            Entry(name, is_directory == "true", int(size), int(millis))
            for name, is_directory, size, millis in rows
            if _is_visible(name)
        )

    def is_empty(self) -> bool:
        return next(self.children(), None) is None

    def read(self) -> bytes:
        with closing(self._filesystem.open(self._path)) as source:
            return bytes(source.readAllBytes())

    def write(self, content: bytes) -> None:
        """Create this file by writing to a temporary path and renaming it once complete."""
        temp_path = StoragePath(
            self._spark, f"{self.path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        )
        with closing(self._filesystem.create(temp_path._path, False)) as target:
            target.write(content)
        temp_path.move_to(self)

    def create(self, parts: Iterable["StoragePath"] = ()) -> None:
        """Create this file by concatenating `parts`, streaming them through a small buffer."""
        copy_bytes = getattr(self._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        with closing(self._filesystem.create(self._path, False)) as target:
            for part in parts:
                with closing(part._filesystem.open(part._path)) as source:
                    copy_bytes(source, target, COPY_BUFFER_BYTES)

    def move_to(self, target: "StoragePath") -> None:
        """Move this file or directory to `target`, which must not already exist."""
        if not self._filesystem.exists(parent := target._path.getParent()):
            self._filesystem.mkdirs(parent)
        if target.exists() or not self._filesystem.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.qualified()} to {target.qualified()}.")

    def move_into(self, target: "StoragePath") -> None:
        """Merge this directory's contents into `target`. Retrying resumes an interrupted move."""
        if target.exists():
            for name in list(self.children()):
                (self / name).move_into(target / name)
        elif self.exists():
            self.move_to(target)

    def remove(self) -> None:
        """Delete this directory recursively. Use only for scratch directories created by the current run."""
        self._filesystem.delete(self._path, True)

    def _from_each(
        self, items: JavaObject, hadoop_class: str, getter: str
    ) -> JavaObject:
        """Map a getter over `items` inside the JVM. One Py4J call per file would take minutes for a day of logs."""
        java = getattr(self._jvm, "java.lang.invoke")
        collections = getattr(self._jvm, _COLLECTIONS)
        method = getattr(
            self._jvm, f"org.apache.hadoop.fs.{hadoop_class}"
        )._java_lang_class.getMethod(getter, None)
        handle = java.MethodHandles.publicLookup().unreflect(method)
        transformer = java.MethodHandleProxies.asInterfaceInstance(
            collections.Transformer._java_lang_class, handle
        )
        return collections.CollectionUtils.collect(items, transformer)


def _is_visible(name: str) -> bool:
    return (
        bool(name)
        and not name.startswith(("_", "."))
        and not name.endswith("._COPYING_")
    )
