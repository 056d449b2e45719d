"""Path operations on any file system Spark is configured for: local, HDFS or an object store."""

from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_UNREADABLE_MARKER_ERRORS = (
    "FileNotFoundException",
    "ChecksumException",
    "EOFException",
)


class Folder:
    """A Hadoop path wrapper for listings and marker files. Data I/O uses Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if the folder does not exist."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def sibling(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.removesuffix(self.name)}{name}")

    def rename(self, target: "Folder") -> None:
        """Rename the folder to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"Could not rename {self.path} to {target.path}.")

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file called `name` in the folder."""
        with closing(self._files.create((self / name)._location)) as file:
            file.write(text.encode())

    def read_note(self, name: str) -> str:
        """Read the text file `name`, or return an empty string if it is missing or its write was interrupted."""
        try:
            with closing(self._files.open((self / name)._location)) as file:
                return file.readAllBytes().decode()
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                in _UNREADABLE_MARKER_ERRORS
            ):
                return ""
            raise

    def mark(self, name: str) -> None:
        """Create an empty marker file called `name` in the folder."""
        self._files.createNewFile((self / name)._location)

    def is_marked(self, name: str) -> bool:
        return (self / name).exists()
