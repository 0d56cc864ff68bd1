"""File and directory helpers that use the cluster's Hadoop file system, not the local disk."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, for use by other clients."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob, fetched as one string to minimize slow JVM calls."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    jvm = spark.sparkContext._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(hadoop_path))
    return list(
        filter(
            None, jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
        )
    )


def list_child_names(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """List the file and subdirectory names in ``path``, optionally filtered by ``prefix``."""
    return [match.split("/")[-1] for match in _glob_paths(spark, f"{path}/{prefix}*")]


def list_parent_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the parent directory name of each file matching the glob pattern."""
    return [match.split("/")[-2] for match in _glob_paths(spark, pattern)]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_files_recursive(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the relative path of every file under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    root = fs.makeQualified(hadoop_path).toString()
    file_statuses = fs.listFiles(hadoop_path, True)
    while file_statuses.hasNext():
        yield file_statuses.next().getPath().toString().removeprefix(root).lstrip("/")


def touch_file(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


class ManagedDirectory:
    """A temporary directory created by this run. The library never deletes outside of one."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path
        self._file_system, self._location = _get_fs_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def discard(self, child_path: str) -> None:
        """Delete a file or subdirectory inside this directory."""
        if not child_path.startswith(
            f"{self.path}/"
        ) or ".." in child_path.removeprefix(self.path).split("/"):
            raise ValueError(f"{child_path} is not within {self.path}")
        self._file_system.delete(_get_fs_and_path(self._spark, child_path)[1], True)

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
