"""File system operations that Spark's readers and writers do not provide.

These use Hadoop's ``FileSystem`` API, so they work with any storage the session can read.
"""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._store.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of the entries directly inside ``directory``."""
        children = self._store.listStatus(self._path(directory))
        return sorted(child.getPath().getName() for child in children)

    def make_folder(self, directory: str) -> None:
        """Create ``directory`` and its parents if they do not exist."""
        self._store.mkdirs(self._path(directory))

    def remove_folder(self, directory: str) -> None:
        """Recursively delete a directory created by this run."""
        self._store.delete(self._path(directory), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._store.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._store.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._store.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)


def read_first_bytes(spark: SparkSession, uri: str, n_bytes: int) -> bytes:
    """Read the first ``n_bytes`` from an encoded URI, decompressing based on the file extension."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(getattr(jvm, "java.net.URI")(uri))
    codec_factory = getattr(
        jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(hadoop_conf)
    codec = codec_factory.getCodec(path)
    stream = path.getFileSystem(hadoop_conf).open(path)
    try:
        stream = stream if codec is None else codec.createInputStream(stream)
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()
