"""Read and write files by exact name.

Spark's writers cannot set output file names, and its readers skip hidden files.
"""

import posixpath
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from barsieve.runtime import register_pickle_by_value, create_small_df

register_pickle_by_value(__name__)


def unpack_files(
    files_df: DataFrame, directory: str, subfolders: Sequence[str] = ()
) -> None:
    """Write each row's ``body`` to its relative ``file_path`` under ``directory``.

    The directory must be accessible to all executors. Task retries are idempotent. The
    directory and its ``subfolders`` are created even if no files are written to them.
    """
    directory = qualify_path(files_df.sparkSession, directory)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_file_system(directory)
        for batch in batches:
            target_paths = [
                _safe_join(root, path) for path in batch["file_path"].to_pylist()
            ]
            for parent in set(map(posixpath.dirname, target_paths)):
                fs.create_dir(parent)
            for target_path, body in zip(target_paths, batch["body"], strict=True):
                with fs.open_output_stream(target_path, compression=None) as file:
                    file.write(body.as_buffer())
            yield batch.select(["file_path"])

    fs, root = resolve_file_system(directory)
    for path in (root, *(posixpath.join(root, subfolder) for subfolder in subfolders)):
        fs.create_dir(path)
    files_df.mapInArrow(write_batches, "file_path string").write.format("noop").mode(
        "append"
    ).save()


def read_files(
    spark: SparkSession, directory: str, file_names: Sequence[str]
) -> DataFrame:
    """Read the named files in ``directory`` on the executors, as ``file_path`` and ``body``."""
    directory = qualify_path(spark, directory)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_file_system(directory)
        for name in (
            name for batch in batches for name in batch["file_path"].to_pylist()
        ):
            with fs.open_input_stream(_safe_join(root, name), compression=None) as file:
                body = file.readall().decode(errors="replace")
            yield pa.record_batch({"file_path": [name], "body": [body]})

    paths_df = create_small_df(
        spark, [(name,) for name in file_names], "file_path string"
    )
    return paths_df.mapInArrow(read_batches, "file_path string, body string")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and authority that Spark's readers would use."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf).makeQualified(hadoop_path).toString()


def resolve_file_system(qualified_path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a `qualify_path` result to a PyArrow file system and the path within it."""
    scheme, _, rest = qualified_path.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def _safe_join(root: str, relative_path: str) -> str:
    if posixpath.isabs(relative_path) or ".." in relative_path.split("/"):
        raise ValueError(f"archived path leaves its folder: {relative_path!r}")
    return posixpath.join(root, relative_path)
