"""File system utilities for storage shared by all executors."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# URI schemes of object stores, where a write becomes visible atomically on close and a rename is a copy.
OBJECT_STORE_SCHEMES = ("s3", "s3a", "gs")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tonnewise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if given, otherwise a unique path for this run under the shared folder."""
    return (
        str(output).rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a unique temporary folder for intermediate files, and delete only that folder on exit."""
    folder = resolve_output_folder(spark, None, "scratch")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def list_subfolders(
    spark: SparkSession, folder: str, holding: str | None = None
) -> list[str]:
    """Return the sorted entry names in ``folder``, optionally only subfolders containing a file named ``holding``."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, pattern = _get_fs_and_path(
        spark, f"{escaped_folder}/*/{holding}" if holding else f"{escaped_folder}/*"
    )
    matches = fs.globStatus(pattern) or []
    return sorted(
        match.getPath().toString().split("/")[-2 if holding else -1]
        for match in matches
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file rather than a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_qualified_path(spark: SparkSession, folder: str) -> str:
    """Return a folder's fully qualified path, including the scheme, matching the file paths Spark reports."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def write_line_atomically(spark: SparkSession, path: str, line: str) -> None:
    """Atomically overwrite a small text file with ``line``, so readers see either the old or the new content."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    write_path = (
        hadoop_path
        if fs.getUri().getScheme() in OBJECT_STORE_SCHEMES
        else hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    )
    with closing(fs.create(write_path)) as stream:
        stream.write(f"{line}\n".encode())
    if write_path is not hadoop_path and not fs.rename(write_path, hadoop_path):
        _rename_with_overwrite(spark, write_path, hadoop_path)


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically overwrite a small JSON file."""
    write_line_atomically(spark, path, json.dumps(content, indent=2))


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, or return ``None`` if it does not exist."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    if not (fs.isDirectory(hadoop_path.getParent()) and fs.exists(hadoop_path)):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def _rename_with_overwrite(
    spark: SparkSession, source: JavaObject, target: JavaObject
) -> None:
    """Rename through ``FileContext``, because ``FileSystem.rename`` cannot overwrite a file on HDFS."""
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context_cls.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration()
    ).rename(source, target, options)


def _get_raw_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the raw file system and qualified path, since local checksum sidecar files prevent atomic overwrites."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    ):
        fs = fs.getRawFileSystem()
    return fs, fs.makeQualified(hadoop_path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``. Works with any storage that Spark can read."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
