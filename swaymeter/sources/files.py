"""File system utilities built on Spark's configured Hadoop file system."""

from uuid import uuid4

from pyarrow import ArrowException, fs
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted full paths under ``directory`` that match the glob ``pattern``."""
    escaped_dir = "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in directory
    )
    filesystem, hadoop_path = _resolve(spark, f"{escaped_dir}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def list_file_sizes(
    spark: SparkSession, directory: str, pattern: str
) -> dict[str, int]:
    """Map each matching file's path to its size in bytes. Unlike :func:`find`, this supports colons in file names."""
    filesystem, hadoop_path = _resolve(spark, directory)
    statuses = filesystem.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return {
        status.getPath().toString(): status.getLen()
        for status in statuses
        if status.isFile()
    }


def resolve_executor_uri(spark: SparkSession, directory: str) -> str:
    """Return the URI that Python workers can use to open a directory.

    Workers use Arrow's file systems and credentials, not Hadoop's. Raises ``ValueError`` if Arrow cannot resolve it.
    """
    filesystem, hadoop_path = _resolve(spark, directory)
    uri = (
        filesystem.makeQualified(hadoop_path)
        .toString()
        .removeprefix("file:")
        .replace("s3a://", "s3://", 1)
    )
    try:
        fs.FileSystem.from_uri(uri)
    except (ArrowException, OSError) as error:
        raise ValueError(
            f"named and hidden files need a file system that Arrow can open, unlike {directory}"
        ) from error
    return uri


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by renaming a temporary file; fail if it exists."""
    write_text(spark, temp_path := f"{path}.{uuid4().hex}.draft", text)
    filesystem, hadoop_path = _resolve(spark, path)
    if filesystem.exists(hadoop_path) or not filesystem.rename(
        _resolve(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fail if it exists."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedFolder:
    """A directory with a unique random name. These are the only directories this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = f"{parent}/swaymeter-{uuid4().hex}"

    def remove(self) -> None:
        filesystem, hadoop_path = _resolve(self._spark, self.path)
        filesystem.delete(hadoop_path, True)
