"""Refresh and read the JSON snapshots of presets, subscribers and profiles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barsieve.operators import ingestion, settings
from barsieve.schemas import (
    PRESET_RECORD_SCHEMA,
    PROFILE_RECORD_SCHEMA,
    SUBSCRIBER_RECORD_SCHEMA,
)
from barsieve.sources.keyed_json import read_keyed_json, write_keyed_json


def read_presets(spark: SparkSession, path: str) -> DataFrame:
    """Read presets from a snapshot directory or a hand-written JSON file."""
    return read_keyed_json(spark, path, "preset", PRESET_RECORD_SCHEMA)


def refresh_presets(sheet: DataFrame, path: str) -> DataFrame:
    """Snapshot the preset sheet, including invalid presets."""
    return write_keyed_json(
        settings.get_current_presets(sheet), path, "preset", PRESET_RECORD_SCHEMA
    )


def refresh_subscribers(sheet: DataFrame, path: str) -> DataFrame:
    """Snapshot the subscriber sheet with typed flags."""
    subscribers = settings.get_current_subscribers(sheet)
    return write_keyed_json(
        subscribers, path, "subscriber_id", SUBSCRIBER_RECORD_SCHEMA
    )


def refresh_profiles(
    listings: DataFrame, profile_pages: DataFrame, path: str, as_of: date | None = None
) -> DataFrame:
    """Snapshot the listed symbols' profiles for the ``as_of`` date, one keyed object per line."""
    profiles = ingestion.get_current_profiles(listings, profile_pages)
    return write_keyed_json(
        profiles, path, "symbol", PROFILE_RECORD_SCHEMA, one_object=False, as_of=as_of
    )
