"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession

# The partition value Spark writes when the partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class SharedPath:
    """A file or directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def matches_any(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches any file or directory."""
        return bool(self._system.globStatus(self._path))

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def child_names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def partition_values(self, column: str) -> list[str]:
        """Return the sorted, non-null partition values of `column` directly under this path."""
        pairs = (name.partition("=") for name in self.child_names())
        return [
            value
            for name, _, value in pairs
            if name == column and value != NULL_PARTITION
        ]

    def parquet_columns(self) -> list[str] | None:
        """Return column names from the footer of the last data file by name, or None if no file."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        hadoop_conf = self._system.getConf()
        for entry in reversed(self._system.globStatus(self._path) or []):
            name = entry.getPath().getName()
            if name.startswith(("_", ".")) or name.endswith(NULL_PARTITION):
                continue
            if entry.isDirectory():
                if columns := SharedPath(
                    self.spark, f"{entry.getPath()}/*"
                ).parquet_columns():
                    return columns
            elif entry.getLen():
                input_file = parquet.util.HadoopInputFile.fromStatus(entry, hadoop_conf)
                with closing(parquet.ParquetFileReader.open(input_file)) as reader:
                    fields = reader.getFileMetaData().getSchema().getFields()
                return [fields.get(i).getName() for i in range(fields.size())]
        return None

    def move_data_files(self, target: SharedPath) -> None:
        """Recursively move Parquet files to `target`, preserving the partition layout."""
        target.make_folder()
        for name in self.child_names():
            if name.endswith(".parquet"):
                (self / name).rename(target / name)
            elif "=" in name:
                (self / name).move_data_files(target / name)

    def rename(self, target: SharedPath) -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = SharedPath(self.spark, f"{self.location}.draft")
        stream = self._system.create(temp_path._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.rename(self)
