"""List directories and read or write small text files through the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._files = self._path_of(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path_of(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self.path, name)

    def absolute_path(self) -> str:
        """Return the directory's absolute path."""
        hadoop_path = self._path_of(".")
        return (
            self.path
            if hadoop_path.isAbsolute()
            else self._files.makeQualified(hadoop_path).toString()
        )

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._files.exists(self._path_of(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self.holds("."):
            return []
        entries = self._files.listStatus(self._path_of("."))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read the full contents of a small UTF-8 file."""
        stream = self._files.open(self._path_of(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def first_line(self, name: str) -> str:
        """Return a file's first non-blank line or an empty string, decompressing if needed."""
        path = self._path_of(name)
        java_io = self._jvm.java.io
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
        codec = codec_factory(self._files.getConf()).getCodec(path)
        stream = self._files.open(path)
        try:
            input_stream = codec.createInputStream(stream) if codec else stream
            lines = iter(
                java_io.BufferedReader(
                    java_io.InputStreamReader(input_stream, "UTF-8")
                ).readLine,
                None,
            )
            return next(
                filter(str.strip, (line.removeprefix("\N{BOM}") for line in lines)), ""
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return ``False`` if it already exists."""
        temp_path = self._path_of(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return not self.holds(name) and self._files.rename(
            temp_path, self._path_of(name)
        )
