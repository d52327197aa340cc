"""File I/O and folder listing helpers built on the same Hadoop file systems that Spark uses."""

import logging
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timedelta
from urllib.parse import quote

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

# Metadata and staging files and folders that Spark and Hadoop write alongside the data.
METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_(spark_|common_)?metadata|\.spark-staging-.*|\..*\.crc",
    re.DOTALL,
)


def join(folder: str, *names: str) -> str:
    """Append path components to ``folder``."""
    return "/".join([str(folder).rstrip("/"), *names])


def literal_path(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the location literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file."""
    file_system, path = hadoop_path(spark, location)
    return file_system.isFile(path)


def modified_at(spark: SparkSession, location: str) -> datetime:
    """Return a file's last modification time in UTC."""
    file_system, path = hadoop_path(spark, location)
    return datetime(1970, 1, 1) + timedelta(
        milliseconds=file_system.getFileStatus(path).getModificationTime()
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, with its scheme and absolute path."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert a location to a URI that Arrow's file systems accept."""
    return quote(qualify_path(spark, location), safe=":/@").replace(
        "s3a://", "s3://", 1
    )


def path_depth(spark: SparkSession, location: str) -> int:
    """Return the number of components in a location's absolute path."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).depth()


def is_hidden(location: str) -> bool:
    """Return whether Spark's readers skip a file because of its name."""
    name = location.rpartition("/")[2]
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def walk(spark: SparkSession, location: str) -> Iterator[str]:
    """Recursively yield all files at a location, including hidden ones, but skip :data:`METADATA_FILE_PATTERN` matches."""
    file_system, root = hadoop_path(spark, location)
    folders = [root]
    while folders:
        for status in file_system.listStatus(folders.pop()):
            path = status.getPath()
            if METADATA_FILE_PATTERN.fullmatch(
                (path_str := path.toString()).rpartition("/")[2]
            ):
                continue
            if status.isDirectory():
                folders.append(path)
            else:
                yield path_str


def list_hidden_files(spark: SparkSession, location: str) -> list[str]:
    """Recursively list the files at a location that Spark skips because of a hidden file or folder name."""
    root = qualify_path(spark, location)
    return [
        path
        for path in walk(spark, root)
        if any(map(is_hidden, [path, *path.removeprefix(root).split("/")]))
    ]


def warn_hidden_files(spark: SparkSession, location: str) -> None:
    """Log a warning for each file returned by :func:`list_hidden_files`."""
    for path in list_hidden_files(spark, location):
        logger.warning(
            "%s is not read while its name, or a folder's, starts with _ or a dot", path
        )


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """List the non-hidden files and folders directly inside ``folder``, sorted by name."""
    file_system, path = hadoop_path(spark, folder)
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return [
        join(folder, name) for name in sorted(names) if not name.startswith((".", "_"))
    ]


def read_first_bytes(spark: SparkSession, location: str, count: int) -> bytes:
    """Read the first ``count`` bytes of a file, or the whole file if it is shorter."""
    file_system, path = hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readNBytes(count))
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(
            spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        ).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file atomically, so readers never see a partial write."""
    file_system, target = hadoop_path(spark, location)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(target.getParent(), f".draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    ).rename(temp_path, target, rename_options)
