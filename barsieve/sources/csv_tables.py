"""CSV tables with headers that round-trip losslessly, for sharing with spreadsheets."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from barsieve.schemas import names
from barsieve.sources.paths import HadoopPath
from barsieve.sources.store import SnapshotTable, PartitionedSnapshotTable

# Use standard quoting and preserve whitespace and line breaks. Nulls are unquoted empty fields and
# empty strings are quoted; the reader can only distinguish them if nullValue is non-empty.
_COMMON_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    **_COMMON_OPTIONS,
    "multiLine": "true",
    "nullValue": "\0",
    "enforceSchema": "false",
}
# The default format would truncate timestamps to milliseconds.
_WRITE_OPTIONS = {
    **_COMMON_OPTIONS,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def create_csv(df: DataFrame, path: str) -> None:
    """Create a CSV table. Raises if ``path`` already exists."""
    df.write.options(**_WRITE_OPTIONS).csv(path, mode="errorifexists")


def append_csv(df: DataFrame, path: str) -> None:
    """Append rows to a CSV table."""
    df.write.options(**_WRITE_OPTIONS).csv(path, mode="append")


def read_csv(
    spark: SparkSession, path: str | list[str], schema: str | StructType
) -> DataFrame:
    """Read a CSV table or spreadsheet export. The header must match ``schema``."""
    return spark.read.load(path, "csv", schema, **_READ_OPTIONS)


class CsvSnapshot(SnapshotTable):
    """A CSV table that is fully overwritten on each write."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        super().__init__(spark, path, schema, "csv", _WRITE_OPTIONS)

    def _load(self, directories: list[str]) -> DataFrame:
        return read_csv(self.spark, directories, self.schema)


class CsvMirror(PartitionedSnapshotTable):
    """A partitioned CSV mirror of a table. The partition ``summary`` must include `checksum_sql`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, **partition_options
    ):
        super().__init__(
            spark, path, schema, "csv", _WRITE_OPTIONS, **partition_options
        )

    def _load(self, directories: list[str]) -> DataFrame:
        return read_csv(self.spark, directories, self.schema)

    def follow(
        self, source: PartitionedSnapshotTable | DataFrame, repair: bool = False
    ) -> set[str]:
        """Sync the mirror with ``source`` using `update`.

        If ``source`` is a stored table with the same partitioning and summary expressions, only
        the partitions that differ are read.
        """
        if isinstance(source, PartitionedSnapshotTable):
            return self.update(source.summaries(), source.read_parts, repair)
        return self.update(self.summarize(source), lambda _: source, repair)

    def update(
        self,
        expected_summaries: dict[str, dict],
        read_partitions: Callable[[Collection[str]], DataFrame],
        repair: bool = False,
        note: dict | None = None,
        gathered: bool = False,
    ) -> set[str]:
        """Rewrite the partitions that differ from ``expected_summaries`` and return their keys.

        ``read_partitions`` must return at least the rows of those partitions. If one fails
        read-back validation, this raises and readers continue to see the previous version. Other
        partitions are assumed intact unless ``repair`` is set, which runs an `audit` first.
        ``note`` is metadata stored in the same commit. See `replace_parts` for ``gathered``.
        """
        current_summaries = (
            (self.audit() if repair else self.summaries()) if self.parts() else {}
        )
        changed = {
            key: summary
            for key, summary in expected_summaries.items()
            if current_summaries.get(key) != summary
        }
        obsolete_partitions = self.parts() - expected_summaries.keys()
        is_note_current = not note or note.items() <= self.note().items()
        if (
            expected_summaries
            and is_note_current
            and not changed
            and not obsolete_partitions
        ):
            return set()

        def validate_summaries(actual: dict[str, dict]) -> None:
            if actual != changed:
                raise RuntimeError(
                    f"the copy at {self.path} reads back as {actual}, not {changed}"
                )

        changed_df = read_partitions(changed).filter(
            expr(f"string({self.part})").isin(list(changed))
        )
        changed_df = changed_df.select(names(self.schema))
        self.replace_parts(
            changed_df, changed, obsolete_partitions, note, validate_summaries, gathered
        )
        return set(changed)

    def audit(self) -> dict[str, dict]:
        """Recompute each partition's summary from its files, treating corrupt files as missing."""
        directories = [
            path
            for path in self.part_folders()
            if HadoopPath(self.spark, path).exists()
        ]
        reader = self.spark.read.options(**_READ_OPTIONS, ignoreCorruptFiles=True)
        partition_sql = "regexp_extract(_metadata.file_path, 'part=([^/]+)/[^/]+$')"
        return self.summarize(
            reader.load(directories, "csv", self.schema), by=partition_sql
        )


def checksum_sql(columns: Sequence[str]) -> str:
    """Return SQL for a checksum of all values in ``columns``, independent of row order."""
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return f"sum(CAST(xxhash64({hash_args}) AS decimal(38, 0))) AS checksum"


def compute_fingerprint(df: DataFrame) -> Row:
    """Return the row count and checksum of ``df`` (see `checksum_sql`)."""
    return df.selectExpr("count(*) AS row_count", checksum_sql(df.columns)).first()
