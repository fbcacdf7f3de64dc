"""Helpers for marker files and small settings files on any Hadoop-compatible file system."""

import json

from pyspark.sql import SparkSession

SETTINGS_FILE = "_settings.json"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, so that it resolves to the same location in every task."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small folder, or an empty list if it does not exist."""
    filesystem, hadoop_path = _locate(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a folder."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    filesystem, hadoop_path = _locate(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    filesystem, hadoop_path = _locate(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def register_settings(spark: SparkSession, folder: str, settings: dict) -> None:
    """Save a folder's settings, raising ValueError if it was initialized with different ones."""
    validate_settings(spark, folder, settings)
    if not exists(spark, f"{folder}/{SETTINGS_FILE}"):
        create_file(spark, f"{folder}/{SETTINGS_FILE}", json.dumps(settings))


def read_settings(spark: SparkSession, folder: str) -> dict:
    """Return a folder's stored settings, or an empty dict if it has none."""
    path = f"{folder}/{SETTINGS_FILE}"
    return json.loads(read_text(spark, path)) if exists(spark, path) else {}


def validate_settings(spark: SparkSession, folder: str, settings: dict) -> None:
    """Raise ValueError if the folder has stored settings that differ from `settings`."""
    if (
        stored_settings := read_settings(spark, folder)
    ) and stored_settings != settings:
        raise ValueError(f"{folder} was begun with {stored_settings}, not {settings}")


class ManagedFolder:
    """A folder created and owned by this object. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._filesystem, self._location = _locate(spark, path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._filesystem.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Schedule the folder for deletion when the application exits."""
        self._filesystem.deleteOnExit(self._location)


def _locate(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
