"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark import SparkContext


def file_size(context: SparkContext, uri: str) -> int:
    """Return the size of a file in bytes, given its URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_fs_and_path(context, context._jvm.java.net.URI(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def exists(context: SparkContext, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(context, path)
    return fs.exists(hadoop_path)


def qualify_path(context: SparkContext, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(context, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(context: SparkContext, directory: str) -> list[str]:
    """Return a directory's sorted, non-hidden entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(context, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(context: SparkContext, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(context, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(context: SparkContext, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it.

    Raises:
        FileExistsError: if the path already exists.
    """
    fs, target_path = _get_fs_and_path(context, path)
    _, temp_path = _get_fs_and_path(
        context, f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


def archive_path(context: SparkContext, path: str, root: str) -> None:
    """Move a file or directory, if it exists, to ``<root>/_retired``. Cleanup is left to its owner."""
    if exists(context, path):
        _move(
            context,
            path,
            f"{root}/_retired/{uuid.uuid4().hex}-{posixpath.basename(path)}",
        )


def archive_and_replace(
    context: SparkContext, temp_path: str, path: str, root: str
) -> None:
    """Archive anything at ``path`` with :func:`archive_path`, then move ``temp_path`` into place."""
    archive_path(context, path, root)
    _move(context, temp_path, path)


def make_temporary_folder(context: SparkContext, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(context, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(context: SparkContext, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory that is deleted when the ``with`` block exits."""
    path = make_temporary_folder(context, parent, prefix)
    fs, hadoop_path = _get_fs_and_path(context, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _move(context: SparkContext, source: str, target: str) -> None:
    fs, target_path = _get_fs_and_path(context, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(context, source)[1], target_path):
        raise OSError(f"{source} could not be moved to {target}")


def _get_fs_and_path(
    context: SparkContext, path: str | JavaObject
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path
