"""Read and write dimension snapshots as JSON objects that map keys to records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    from_json,
    map_from_entries,
    sort_array,
    struct,
    to_json,
)

from barsieve.schemas import names
from barsieve.sources.store import DatedSnapshotTable, list_committed_versions

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "ignoreNullFields": "false",
    "mode": "FAILFAST",
}


def write_keyed_json(
    df: DataFrame,
    path: str,
    key_col: str,
    record_schema: str,
    *,
    one_object: bool = True,
    as_of: date | None = None,
) -> DataFrame:
    """Replace the snapshot at ``path`` with ``df`` and return the written rows.

    ``df`` must be unique on ``key_col``. The default writes a single JSON object, which suits
    small, manually maintained tables. For growing tables, pass ``one_object=False`` to write one
    keyed object per line from all tasks in parallel. A write with an ``as_of`` date earlier than
    the current snapshot's does not replace it.
    """
    entry = struct(key_col, struct(*names(record_schema)))
    entries = sort_array(collect_list(entry)) if one_object else array(entry)
    json_df = df.select(
        to_json(map_from_entries(entries), _JSON_OPTIONS).alias("value")
    )
    snapshot = DatedSnapshotTable(df.sparkSession, path, "value string", "text")
    return _parse_records(snapshot.store(json_df, as_of), key_col, record_schema)


def read_keyed_json(
    spark: SparkSession,
    path: str,
    key_col: str,
    record_schema: str,
    *,
    one_object: bool = True,
) -> DataFrame:
    """Read a snapshot directory or plain JSON file as one row per record. Malformed JSON raises."""
    latest_version = next(list_committed_versions(spark, path), None)
    json_df = spark.read.text(
        latest_version.folder if latest_version else path, wholetext=one_object
    )
    return _parse_records(json_df, key_col, record_schema)


def _parse_records(json_df: DataFrame, key_col: str, record_schema: str) -> DataFrame:
    records = from_json("value", f"map<string, struct<{record_schema}>>", _JSON_OPTIONS)
    return json_df.select(explode(records).alias(key_col, "record")).select(
        key_col, "record.*"
    )
