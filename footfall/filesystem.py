"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import closing

from pyspark.sql import SparkSession

UNFINISHED = ".unfinished"

_COPY_BUFFER_BYTES = 1 << 20


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_dir(spark: SparkSession, folder: str, hidden: bool = False) -> list[str]:
    """Return the sorted entry names in ``folder``, if it exists; ``hidden`` includes those that Spark ignores."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if hidden or not name.startswith(("_", ".")))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` fully qualified with the scheme and host that Spark would use."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def create(spark: SparkSession, location: str, content: bytes = b"") -> None:
    """Create a small file and its parent directories; fail if the file already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.create(path, False)) as output_stream:
        output_stream.write(content)


def read(spark: SparkSession, location: str) -> bytes:
    """Read the contents of a small file."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as input_stream:
        return bytes(input_stream.readAllBytes())


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each file directly in ``folder``, keyed by name."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(path)
        if status.isFile()
    }


def is_dir(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getFileStatus(path).isDirectory()


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def make_temp_dir(
    spark: SparkSession, folder: str, until_exit: bool = True
) -> Callable[[], object]:
    """Create a directory and return a callback that deletes it. With ``until_exit``, it is also deleted on exit.

    Raises ``FileExistsError`` if the directory already exists, so cleanup never deletes pre-existing data.
    """
    fs, path = _resolve_hadoop_path(spark, folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    if until_exit:
        fs.deleteOnExit(path)
    return lambda: (fs.delete(path, True), fs.cancelDeleteOnExit(path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, overwriting any existing ``target`` in the same operation so it stays intact until replaced."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if not fs.rename(source_path, target_path):
        # Some file systems require an explicit OVERWRITE option to replace a file.
        rename_enum = _get_java_class(spark, "org.apache.hadoop.fs.Options$Rename")
        file_context_class = _get_java_class(spark, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_class.getFileContext(
            fs.getUri(), spark._jsc.hadoopConfiguration()
        )
        file_context.rename(
            source_path,
            target_path,
            _to_java_array(spark, rename_enum, [rename_enum.OVERWRITE]),
        )


def supports_concat(spark: SparkSession, location: str) -> bool:
    """Return whether the file system supports native concatenation, which HDFS does without copying data."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.hasPathCapability(path, "fs.capability.paths.concat")


def concat(spark: SparkSession, target: str, parts: Iterable[str]) -> None:
    """Natively concatenate ``parts`` into the new file ``target``. Parts must be non-empty and in its directory."""
    create(spark, target)
    fs, path = _resolve_hadoop_path(spark, target)
    part_paths = [_resolve_hadoop_path(spark, part)[1] for part in parts]
    fs.concat(
        path,
        _to_java_array(
            spark, _get_java_class(spark, "org.apache.hadoop.fs.Path"), part_paths
        ),
    )


def concatenate(spark: SparkSession, target: str, parts: Iterable[str]) -> None:
    """Concatenate ``parts`` into ``target`` by streaming them through a fixed-size buffer on the driver.

    Writes to a temporary file next to ``target`` and then renames it, so a failure leaves an existing file intact.
    """
    temp_location = f"{target}.{uuid.uuid4().hex}{UNFINISHED}"
    fs, path = _resolve_hadoop_path(spark, temp_location)
    copy_bytes = _get_java_class(spark, "org.apache.hadoop.io.IOUtils").copyBytes
    with closing(fs.create(path, False)) as output_stream:
        for part in parts:
            part_fs, part_path = _resolve_hadoop_path(spark, part)
            with closing(part_fs.open(part_path)) as input_stream:
                copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)
    move(spark, temp_location, target)


def _to_java_array(spark: SparkSession, kind, items: Sequence):
    array = spark.sparkContext._gateway.new_array(kind, len(items))
    for index, item in enumerate(items):
        array[index] = item
    return array
