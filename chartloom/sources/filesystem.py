"""Directory listing and small-file I/O through Spark's Hadoop file system.

PySpark has no public API for these operations, so all JVM calls are isolated in this module.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def make_hadoop_conf_getter(spark: SparkSession) -> Callable[..., str | None]:
    """Return a getter for the first non-empty value among Hadoop config keys, also checking credential providers."""
    hadoop_conf = _get_hadoop_conf(spark)

    def get_first_value(*keys: str) -> str | None:
        return next(
            filter(
                None,
                ("".join(hadoop_conf.getPassword(key) or "").strip() for key in keys),
            ),
            None,
        )

    return get_first_value


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified, percent-encoded URI, resolving ViewFS paths to their mount targets."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    filesystem = hadoop_path.getFileSystem(_get_hadoop_conf(spark))
    is_viewfs = filesystem.getUri().getScheme() == "viewfs"
    return (
        (
            filesystem.resolvePath(hadoop_path)
            if is_viewfs
            else filesystem.makeQualified(hadoop_path)
        )
        .toUri()
        .toASCIIString()
    )


class Folder:
    """A directory on any file system accessible to the session. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._to_path(self._root, name) if name else self._root

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under `name`."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def has_partitions(self) -> bool:
        return len(self._fs.globStatus(self._child("*=*"))) > 0

    def names(self, *, hidden: bool = False) -> list[str]:
        """List entry names in sorted order. Names starting with `_` or `.` are included only if `hidden` is true."""
        if not self.exists():
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._root))
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(self._child(name).toString())
