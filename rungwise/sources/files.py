"""Lightweight metadata operations on any file system that Spark can access."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

# Folders that this process reserved for its own writes. Nothing outside them is ever deleted.
_OWNED_FOLDERS: set[str] = set()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A location on a Hadoop-compatible file system. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._jvm = self._gateway.jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def join(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def _locate(self, name: str):
        return self._hadoop_path(self.join(name))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches the glob ``pattern``."""
        return bool(self._fs.globStatus(self._locate(pattern)))

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._locate("")).isFile()

    def total_bytes(self, name: str) -> int:
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def children(self, name: str = "") -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(name))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def read_blocks(self, name: str, block_size: int = 2**20) -> Iterator[bytes]:
        with closing(self._fs.open(self._locate(name))) as stream:
            while block := stream.readNBytes(block_size):
                yield bytes(block)

    def read_bytes(self, name: str) -> bytes:
        return b"".join(self.read_blocks(name))

    def new_name(self, prefix: str) -> str:
        """Generate a unique folder name and register it as owned by this process."""
        name = f"{prefix}{uuid.uuid4().hex}"
        _OWNED_FOLDERS.add(self.join(name))
        return name

    def remove_if_own(self, name: str) -> bool:
        """Delete a folder only if this process registered it, or its parent, through ``new_name``."""
        is_owned = not _OWNED_FOLDERS.isdisjoint(
            [self.join(name), posixpath.dirname(self.join(name))]
        )
        if is_owned:
            self._fs.delete(self._locate(name), True)
            _OWNED_FOLDERS.discard(self.join(name))
        return is_owned

    def publish_text(self, name: str, text: str, replace: bool = False) -> None:
        """Write a text file atomically. Raise ``FileExistsError`` if it exists, unless ``replace`` is set."""
        if not replace and self.exists(name):
            raise FileExistsError(self.join(name))
        target_path = self._locate(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        with closing(self._fs.create(temp_path)) as stream:
            stream.write(text.encode())
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        file_context = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
        file_context.getFileContext(self._fs.getUri(), self._fs.getConf()).rename(
            temp_path, target_path, options
        )
