"""File utilities not covered by the DataFrame API, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """Write `text` to `path`, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, text: str, draft_path: str, path: str
) -> None:
    """Create a new file at `path` by renaming a temp file, so readers never see a partial write."""
    fs, temp_path = _resolve_hadoop_path(spark, draft_path)
    _, target = _resolve_hadoop_path(spark, path)
    write_text(spark, text, draft_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(temp_path, target):
        raise FileExistsError(f"{path} was created by another writer")


def change_file_extensions(
    spark: SparkSession, directory: str, old_ext: str, new_ext: str
) -> None:
    """Rename newly written files from `old_ext` to `new_ext` to match their actual format."""
    for name in list_directory(spark, directory):
        if name.endswith(old_ext):
            fs, source = _resolve_hadoop_path(spark, f"{directory}/{name}")
            _, target = _resolve_hadoop_path(
                spark, f"{directory}/{name.removesuffix(old_ext)}{new_ext}"
            )
            if fs.exists(target) or not fs.rename(source, target):
                raise FileExistsError(f"{directory}/{name} could not be renamed")


def replace_file_atomically(spark: SparkSession, draft_path: str, path: str) -> None:
    """Atomically move the fully written `draft_path` to `path`, overwriting any existing file."""
    fs, temp_path = _resolve_hadoop_path(spark, draft_path)
    _, target = _resolve_hadoop_path(spark, path)
    fs.mkdirs(target.getParent())
    if fs.exists(target):
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        file_context.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, target, options
        )
    elif not fs.rename(temp_path, target):
        raise OSError(f"{draft_path} could not be renamed to {path}")


class TemporaryDirectory:
    """A temporary directory that is deleted by `remove()` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/orderloom-{uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
