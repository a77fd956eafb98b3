"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on the file system identified by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        glob_filter = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path, glob_filter)
        )

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def parquet_columns(self) -> list[str]:
        """Read the column names directly from the Parquet footer to avoid triggering a Spark job."""
        jvm = self._spark._jvm
        input_file = getattr(
            jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromPath(self._path, self._fs.getConf())
        options = (
            getattr(jvm, "org.apache.parquet.HadoopReadOptions")
            .builder(self._fs.getConf())
            .build()
        )
        reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file, options
        )
        try:
            schema = reader.getFileMetaData().getSchema()
            return [
                schema.getFieldName(index) for index in range(schema.getFieldCount())
            ]
        finally:
            reader.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write to a hidden temporary file and rename it, so readers never see a partial write."""
        temp_path = SharedPath(
            self._spark, f"{self._path.getParent().toString()}/.{uuid4().hex}"
        )._path
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(str(self))


class TemporaryFolder(SharedPath):
    """A uniquely named directory under ``parent``, deleted on ``discard`` or application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/rollbook-{uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
        self._handed_out: set[str] = set()

    def new_path(self, label: str) -> str:
        """Allocate a unique path in this directory."""
        path = f"{self}/{label}-{uuid4().hex}"
        self._handed_out.add(path)
        return path

    def discard_path(self, path: str) -> None:
        """Delete a path allocated by ``new_path``. Raise ``KeyError`` for any other path."""
        self._handed_out.remove(path)
        self._fs.delete(SharedPath(self._spark, path)._path, True)

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
