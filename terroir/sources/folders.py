"""File and directory operations that Spark's readers and writers lack, for any Hadoop file system."""

from contextlib import closing
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a `qualify_path` result. For Python workers, which have no JVM."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path)
    )


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory, raising FileExistsError if it exists and is not empty."""
    if list_folder(spark, path):
        raise FileExistsError(f"{path} is not empty")
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    write_text(spark, path, "")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(hadoop_fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(hadoop_fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
