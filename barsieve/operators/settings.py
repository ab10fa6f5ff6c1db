"""Deduplicate, validate and parse the manually maintained preset and subscriber sheets."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barsieve.functions import cells
from barsieve.operators.keyed import keep_last

THRESHOLD_COLUMNS = ("min_value", "price_min", "price_max")
LENGTH_COLUMNS = (
    "sma_short",
    "sma_long",
    "breakout_high",
    "breakout_low",
    "sto_fast",
    "sto_slow",
)
SUBSCRIBER_FLAGS = ("active", "realtime", "wants_message", "wants_image")


@dataclass(frozen=True, order=True)
class Preset:
    """A set of scan parameters: three screening thresholds and six window lengths in bars."""

    name: str
    min_value: float
    price_min: float
    price_max: float
    sma_short: int
    sma_long: int
    breakout_high: int
    breakout_low: int
    sto_fast: int
    sto_slow: int

    def __post_init__(self) -> None:
        if any(getattr(self, length) < 1 for length in LENGTH_COLUMNS):
            raise ValueError(f"preset {self.name!r} has a length below 1")

    @property
    def min_value_m(self) -> float:
        """The minimum traded value in millions, scaled using decimal arithmetic."""
        return float(Decimal(str(self.min_value)).scaleb(-6))


def _deduplicate_by_name(sheet: DataFrame, key_column: str) -> DataFrame:
    return keep_last(
        sheet.filter(f"{key_column} <> ''"), [key_column], ["row_no"]
    ).drop("row_no")


def get_current_presets(sheet: DataFrame) -> DataFrame:
    """Return the last row for each preset name, even if incomplete. Unnamed rows are dropped."""
    return _deduplicate_by_name(sheet, "preset")


def validate_presets(presets: DataFrame) -> DataFrame:
    """Add a ``usable`` flag: true if all thresholds are non-null and all lengths are at least 1."""
    conditions = [f"{name} IS NOT NULL" for name in THRESHOLD_COLUMNS] + [
        f"{name} >= 1" for name in LENGTH_COLUMNS
    ]
    return presets.selectExpr(
        "*", f"coalesce({' AND '.join(conditions)}, false) AS usable"
    )


def get_usable_preset_names(presets: DataFrame) -> DataFrame:
    """Return the names of the usable presets."""
    return validate_presets(presets).filter("usable").select("preset")


def collect_usable_presets(presets: DataFrame) -> list[Preset]:
    """Collect the usable presets, sorted by name, so their lengths can be query plan literals."""
    usable_df = validate_presets(presets).filter("usable")
    return sorted(
        Preset(*row)
        for row in usable_df.select(
            "preset", *THRESHOLD_COLUMNS, *LENGTH_COLUMNS
        ).collect()
    )


def get_current_subscribers(sheet: DataFrame) -> DataFrame:
    """Return the last row for each subscriber ID, with its flags parsed as booleans."""
    flags = {name: expr(cells.parse_boolean(name)) for name in SUBSCRIBER_FLAGS}
    return _deduplicate_by_name(sheet, "subscriber_id").withColumns(flags)


def get_report_recipients(subscribers: DataFrame, presets: DataFrame) -> DataFrame:
    """Return the active subscribers whose preset is usable."""
    return subscribers.filter("active").join(
        get_usable_preset_names(presets), "preset", "left_semi"
    )
