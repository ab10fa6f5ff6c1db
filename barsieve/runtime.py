"""Spark runtime helpers for sessions, shared work directories and parallelism."""

import atexit
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_JVM_OPTIONS = "-XX:-DontCompileHugeMethods -XX:+UseParallelGC"

# None of these settings affect query results.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Long-running streams checkpoint every micro-batch, so let Spark clean up unused checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Computing indicators generates more classes than the default codegen cache holds, and
    # the generated methods can exceed the JVM's default size limit for JIT compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.driver.defaultJavaOptions": _JVM_OPTIONS,
    "spark.executor.defaultJavaOptions": _JVM_OPTIONS,
    # Rendering these wide plans after every stage and capturing Column call sites takes seconds.
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state includes every tick seen, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, applying ``overrides`` on top of `SESSION_DEFAULTS`."""
    builder = SparkSession.builder.appName("barsieve")
    return builder.config(map={**SESSION_DEFAULTS, **(overrides or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which is also the number of splits for skewed keys."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_checkpoint_root()


@cache
def _get_local_checkpoint_root() -> str:
    root = tempfile.mkdtemp(prefix="barsieve-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root for one run's tables."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a reliable checkpoint that survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_root(df.sparkSession))
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
