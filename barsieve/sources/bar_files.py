"""Read and write bars as one CSV file per symbol. The symbol is stored only in the file name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, from_csv, lit, ltrim, split

from barsieve.functions import cells
from barsieve.functions.clock import format_date
from barsieve.functions.messages import format_plain_number
from barsieve.functions.select import evaluate_once
from barsieve.operators.keyed import keep_first, keep_last
from barsieve.schemas import PRICE_COLUMNS
from barsieve.sources.archive import read_files, unpack_files
from barsieve.sources.paths import HadoopPath
from barsieve.sources.store import list_committed_versions, new_version

# CSV headers by column name. Daily files use this order; vendor files may use any order.
DAILY_HEADERS = {
    "day_no": "Day",
    "bar_date": "Date",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "adj_close": "adjClose",
    "volume": "Volume",
}
VENDOR_HEADERS = {
    "bar_date": "Date",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "volume": "Volume",
}


def _list_hidden_files(spark: SparkSession, directory: str, suffix: str) -> list[str]:
    """List the files that Spark skips because their symbol starts with a dot or an underscore."""
    return [file.name for file in HadoopPath(spark, directory).glob(f"[._]*{suffix}")]


def _files(spark: SparkSession, directory: str, suffix: str) -> DataFrame:
    """Read each file into one row with its symbol and lines.

    A file holds the daily bars of a single symbol, so it is small enough to read whole.
    """
    # Spark URL-encodes file names but leaves plus signs unescaped.
    file_name_sql = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    visible_df = spark.read.text(directory, wholetext=True, pathGlobFilter=f"*{suffix}")
    files_df = visible_df.selectExpr(f"{file_name_sql} AS file_path", "value AS body")
    if hidden_files := _list_hidden_files(spark, directory, suffix):
        files_df = files_df.union(read_files(spark, directory, hidden_files))
    symbol = expr(f"left(file_path, length(file_path) - {len(suffix)})")
    lines = split(ltrim("body", lit("\N{BYTE ORDER MARK}")), r"\r?\n|\r\z")
    return files_df.select(symbol.alias("symbol"), lines.alias("lines"))


def read_daily_files(
    spark: SparkSession, directory: str, suffix: str = ".csv"
) -> DataFrame:
    """Parse every line that has exactly eight fields and a dd/MM/yyyy date, adding ``line_no``.

    Fields may be quoted and contain thousands separators. Headers and truncated lines are
    skipped; duplicate dates are kept. ``directory`` contains either the files themselves or
    versioned exports from `write_daily_files`, of which the latest committed one is read.
    """
    directory = next(
        (version.folder for version in list_committed_versions(spark, directory)),
        directory,
    )
    schema = ", ".join(f"{name} string" for name in (*DAILY_HEADERS, "_corrupt_record"))
    parsed = from_csv("line", schema, {"escape": '"'})
    value_exprs = {name: f"trim(replace(field.{name}, ','))" for name in DAILY_HEADERS}
    return (
        _files(spark, directory, suffix)
        .selectExpr("symbol", "posexplode_outer(lines) AS (line_no, line)")
        .select("symbol", "line_no", explode(array(parsed)).alias("field"))
        .filter("field._corrupt_record IS NULL")
        .selectExpr(
            "symbol",
            f"{cells.parse_day_first_date('field.bar_date')} AS bar_date",
            f"{cells.whole_number(value_exprs['day_no'], kind='int')} AS day_no",
            *(
                f"{cells.number(value_exprs[name])} AS {name}"
                for name in (*PRICE_COLUMNS, "adj_close")
            ),
            f"{cells.whole_number(value_exprs['volume'])} AS volume",
            "line_no",
        )
        .filter("bar_date IS NOT NULL")
    )


def read_daily_bars(spark: SparkSession, directory: str) -> DataFrame:
    """Read daily bars, deduplicated by symbol and date.

    Files are ordered newest first, so the first occurrence is kept.
    """
    bars_df = read_daily_files(spark, directory).drop("day_no", "adj_close")
    return keep_first(bars_df, ["symbol", "bar_date"], ["line_no"]).drop("line_no")


def read_vendor_files(
    spark: SparkSession, directory: str, suffix: str = ".BK.csv"
) -> DataFrame:
    """Read vendor bars, resolving column positions from each file's header.

    Missing columns are null. Lines are skipped if their field count differs from the header's
    or they lack a yyyy-MM-dd date. Bars are deduplicated by symbol and date, keeping the last line.
    """
    parsers = {"bar_date": cells.iso_date, "volume": cells.whole_number}
    position_exprs = [
        f"int(array_position(header, '{header}')) - 1 AS {name}_at"
        for name, header in VENDOR_HEADERS.items()
    ]
    value_exprs = [
        f"{parsers.get(name, cells.number)(f'trim(get(field, {name}_at))')} AS {name}"
        for name in VENDOR_HEADERS
    ]
    bars_df = (
        _files(spark, directory, suffix)
        .selectExpr("*", "split(lines[0], ',') AS header")
        .selectExpr("symbol", "lines", "size(header) AS width", *position_exprs)
        .selectExpr("*", "posexplode_outer(lines) AS (line_no, line)")
        .selectExpr("*", evaluate_once("split(line, ',')", "field"))
        .filter("line_no > 0 AND size(field) = width")
        .selectExpr("symbol", *value_exprs, "line_no")
        .filter("bar_date IS NOT NULL")
    )
    return keep_last(bars_df, ["symbol", "bar_date"], ["line_no"]).drop("line_no")


def write_daily_files(bars_df: DataFrame, directory: str, suffix: str = ".csv") -> None:
    """Write one CSV file per symbol, newest bar first. Requires all `DAILY_HEADERS` columns.

    Missing values are written as a dash. Raises if a symbol is empty or contains a slash. Each
    export is a new version under ``directory``, so symbols from earlier exports do not carry
    over and readers never see a failed export.
    """
    field_exprs = [
        (
            format_date(name)
            if name == "bar_date"
            else format_plain_number(name, missing="-")
        )
        for name in DAILY_HEADERS
    ]
    line_sql = f"struct(bar_date, concat_ws(',', {', '.join(field_exprs)}) AS line)"
    lines = expr(f"sort_array(collect_list({line_sql}), false).line AS lines")
    file_stem_sql = (
        "IF(symbol RLIKE '^$|/', raise_error('not a file name: ' || symbol), symbol)"
    )
    header = ",".join(DAILY_HEADERS.values())
    body_sql = rf"concat_ws('\n', '{header}', lines, '') AS body"
    grouped_df = bars_df.groupBy("symbol").agg(lines)
    with new_version(bars_df.sparkSession, directory) as version:
        unpack_files(
            grouped_df.selectExpr(
                f"{file_stem_sql} || '{suffix}' AS file_path", body_sql
            ),
            version.path,
        )
