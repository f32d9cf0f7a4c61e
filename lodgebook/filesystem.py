"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any file system Spark supports."""

from pyspark.sql import SparkSession

# Marker file created in a directory once it has been fully written.
COMPLETION_MARKER = "_COMPLETE"
# Matches every name except Spark's part files, markers and hidden files.
_NON_SPARK_OUTPUT_GLOB = "{[^p_.]*,p,p[^a]*,pa,pa[^r]*,par,par[^t]*,part,part[^-]*}"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to `base_dir`."""
    fs, hadoop_path = _resolve(spark, f"{base_dir}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def validate_output_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise FileExistsError if overwriting it would replace anything other than Spark output."""
    non_spark_paths = glob_paths(spark, path, _NON_SPARK_OUTPUT_GLOB)
    fs, hadoop_path = _resolve(spark, path)
    if non_spark_paths or fs.isFile(hadoop_path):
        raise FileExistsError(
            f"Refusing to overwrite {path}, which Spark did not write: {non_spark_paths[:3]}"
        )
    return path


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Raise FileExistsError if the path exists."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory created by `make_temporary_folder` in this application. No-op for any other path."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)
