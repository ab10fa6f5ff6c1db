"""Read input tables with their declared schemas. Each is a ``NAME.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from barsieve.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``folder``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_pages(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read pages for parsing, repartitioning if highly compressed HTML yields too few splits."""
    pages = read_input(spark, folder, name)
    num_cores = spark.sparkContext.defaultParallelism
    too_few_splits = pages.rdd.getNumPartitions() * 2 <= num_cores
    return pages.repartition(num_cores, "page_id") if too_few_splits else pages


def stream_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir`` using the schema of table ``name``."""
    return spark.readStream.schema(INPUT_SCHEMAS[name]).parquet(input_dir)
