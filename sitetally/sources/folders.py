"""Manage small metadata files on any file system Spark writes to (HDFS, object store, disk)."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index


class Folder:
    """A folder accessed through the session's Hadoop configuration. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, since non-Hadoop libraries require the scheme."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """List the entry names of a small folder. Use ``entries`` if the folder may be large."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def entries(self) -> DataFrame:
        """List every entry's ``name``, including hidden and empty files, entirely in the JVM."""
        jvm = self.spark._jvm

        def to_object_array(array):
            """Copy to an ``Object[]``, since Py4J does not support array covariance."""
            objects = self.spark.sparkContext._gateway.new_array(jvm.Object, len(array))
            jvm.System.arraycopy(array, 0, objects, 0, len(array))
            return objects

        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._root)
        )
        path_strings = jvm.org.apache.commons.lang3.ArrayUtils.toStringArray(
            to_object_array(paths)
        )
        path_dataset = self.spark._jsparkSession.createDataset(
            jvm.java.util.Arrays.asList(to_object_array(path_strings)),
            jvm.org.apache.spark.sql.Encoders.STRING(),
        )
        name = substring_index("value", "/", -1).alias("name")
        return DataFrame(path_dataset.toDF(), self.spark).select(name)

    def size(self) -> int:
        """Return the recursive size in bytes, excluding top-level markers and hidden entries."""
        hidden_paths = [
            entry.getPath() for entry in self._files.globStatus(self._entry("[_.]*"))
        ]
        total, *hidden_summaries = (
            self._files.getContentSummary(path) for path in (self._root, *hidden_paths)
        )
        return total.getLength() - sum(
            summary.getLength() for summary in hidden_summaries
        )

    def file_sizes(self) -> dict[str, int]:
        """Recursively map relative file paths to sizes in bytes. Intended for small folders."""
        sizes = {}
        for entry in self._files.listStatus(self._root):
            name = entry.getPath().getName()
            if entry.isFile():
                sizes[name] = entry.getLen()
            else:
                sizes |= {
                    f"{name}/{file}": n
                    for file, n in self.child(name).file_sizes().items()
                }
        return sizes

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._entry(f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"could not create {self.path}/{name}")

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry into ``target``, failing if the name already exists there."""
        self._files.mkdirs(target._entry(name).getParent())
        if target.has(name) or not self._files.rename(
            self._entry(name), target._entry(name)
        ):
            raise OSError(f"could not move {self.path}/{name} into {target.path}")

    def hand_over(self, target: "Folder", prefix: str) -> None:
        """Move all non-hidden entries into ``target``, prepending ``prefix`` to each name."""
        for name in (name for name in self.names() if not name.startswith(("_", "."))):
            if not self._files.rename(self._entry(name), target._entry(prefix + name)):
                raise OSError(f"could not move {self.path}/{name} into {target.path}")

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")


class ManagedFolder(Folder):
    """A uniquely named folder created on instantiation. Only managed folders can be deleted."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "sitetally"
    ) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._files.mkdirs(self._root)

    def remove(self, name: str) -> None:
        self._files.delete(self._entry(name), True)

    def discard(self) -> None:
        self._files.delete(self._root, True)

    def move_into(self, parent: Folder) -> None:
        Folder(self.spark, self.path.removesuffix(self.name)).move(self.name, parent)
        super().__init__(self.spark, f"{parent.path}/{self.name}")


class TemporaryFolder(ManagedFolder):
    """A folder that is removed when the application ends."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent)
        self._files.deleteOnExit(self._root)

    def release(self) -> None:
        """Remove the folder now instead of at application exit."""
        self.discard()
        self._files.cancelDeleteOnExit(self._root)


def read_parquet_columns(df: DataFrame) -> set[str] | None:
    """Read column names from one input file's Parquet footer, or ``None`` if there are no files."""
    spark = df.sparkSession
    # Keep the file list in the JVM, since a large table has millions of paths.
    files = df._jdf.inputFiles()
    if not len(files):
        return None
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        spark._jvm.java.net.URI(files[0])
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), path)
    return {
        field.getName()
        for field in footer.getFileMetaData().getSchema().getFields().toArray()
    }
