"""Path operations on Spark's configured Hadoop file system. No row data is handled here."""

import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory path that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    def sibling(self, name: str) -> "Location":
        return Location(self.spark, self.path.removesuffix(self.name) + name)

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def is_mounted(self) -> bool:
        """Return whether the path is on a local mount rather than HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the size of the file or directory tree in bytes, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._handle).getLength()
            if self.exists()
            else 0
        )

    def count(self, pattern: str) -> int:
        """Count the directory entries that match a glob pattern."""
        return len(self._files.globStatus((self / pattern)._handle) or ())

    def last(self, pattern: str) -> "Location | None":
        """Return the lexicographically last entry that matches a glob pattern, or None."""
        statuses = self._files.globStatus((self / pattern)._handle) or ()
        return (
            self / statuses[len(statuses) - 1].getPath().getName()
            if len(statuses)
            else None
        )

    def names(self, pattern: str = "[^_.]*") -> list[str]:
        """List matching entry names in sorted order. Like Spark, skip hidden ones by default."""
        statuses = self._files.globStatus((self / pattern)._handle) or ()
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def move_to(self, target: "Location") -> None:
        """Rename this path to the target, which must not already exist."""
        self._files.mkdirs(target._handle.getParent())
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        with closing(self._files.open(self._handle)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text_once(self, text: str) -> None:
        self.write_once(text.encode())

    def write_once(self, content: bytes) -> None:
        """Atomically create a small file, unless it already exists."""
        if self.exists():
            return
        with Draft(self) as draft:
            with closing(self._files.create(draft._handle)) as stream:
                stream.write(content)
            draft.publish()


def open_table_folder(spark: SparkSession, path: str, prefix: str) -> Location:
    """Return the table directory after validating that all visible entries start with `prefix`.

    Writing into a table with a different layout would leave both unreadable.
    """
    location = Location(spark, path)
    if location.is_file() or location.count("[^_.]*") != location.count(f"{prefix}*"):
        raise FileExistsError(f"{path} holds something other than {prefix}* folders")
    return location


class Draft(Location):
    """A hidden staging path next to a target, published by renaming it into place.

    An unpublished draft is discarded when its `with` block exits. Drafts are the only paths this
    library deletes, so it only ever removes data that it has just written.
    """

    def __init__(self, target: Location):
        super().__init__(
            target.spark, target.sibling(f"_draft-{uuid.uuid4().hex}").path
        )
        self.target = target
        self.published = False

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *_: object) -> None:
        if not self.published:
            self.discard()

    def publish(self) -> None:
        """Atomically make the draft visible to readers by renaming it to the target."""
        self.move_to(self.target)
        self.published = True

    def discard(self, subdir: str | None = None) -> None:
        """Delete this draft's output, or one subdirectory of it, whether published or not."""
        location = self.target if self.published else self
        self._files.delete((location / subdir if subdir else location)._handle, True)
