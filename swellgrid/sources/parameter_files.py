"""The four parameter tables as comma-separated files.

Each file is UTF-8 text with a header line, one folder a table.  Texts with
commas, quotes or line breaks stand in quotes, quotes inside them are doubled,
an empty text is ``""`` and a field without anything is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.publish import publish
from .schemas import SPOT_THRESHOLDS

PARAMETER_FILES = {
    "spots": "spot_id BIGINT, spot_name STRING, country STRING, region STRING, latitude DOUBLE, longitude DOUBLE, timezone STRING",
    "break_characteristics": (
        "spot_id BIGINT, break_type STRING, break_orientation_deg DOUBLE, tide_preference STRING, "
        "preferred_period_min_s DOUBLE, difficulty STRING, source STRING"
    ),
    "direction_windows": (
        "spot_id BIGINT, direction_type STRING, direction_min_deg DOUBLE, direction_max_deg DOUBLE, "
        "preference_level STRING, source STRING"
    ),
    "spot_thresholds": SPOT_THRESHOLDS,
}

#: What the parser gives for a field without anything; no text holds this character.
_NOTHING = "\u0000"


def read_parameter_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Typed rows of one file; a line that does not fit the schema is an error."""
    return spark.read.schema(schema).csv(
        path, header=True, enforceSchema=False, mode="FAILFAST", multiLine=True, lineSep="\n", quote='"', escape='"',
        nullValue=_NOTHING, emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )


def load_parameter_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all four files of a folder and write them as typed tables."""
    return {
        name: publish(spark, read_parameter_file(spark, f"{folder}/{name}.csv", schema), name)
        for name, schema in PARAMETER_FILES.items()
    }
