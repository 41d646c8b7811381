"""Column expressions shared by the operators and reports.

All are built from ``pyspark.sql.functions``, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from larder.functions.geo import (
    EARTH_RADIUS_M,
    METERS_PER_MILE,
    great_circle_m,
    miles_between,
    rounded_miles,
    unit_vector,
    whole_miles,
)
from larder.functions.payload import (
    PAYLOAD_FIELDS,
    is_json,
    is_json_object,
    payload_status,
    strip_stars,
    with_payload_fields,
)
from larder.functions.text import clean_recipe_tag, lower_key, norm_key
from larder.functions.timecols import epoch_seconds, seconds_crossed

__all__ = [
    "EARTH_RADIUS_M",
    "METERS_PER_MILE",
    "great_circle_m",
    "miles_between",
    "rounded_miles",
    "unit_vector",
    "whole_miles",
    "PAYLOAD_FIELDS",
    "is_json",
    "is_json_object",
    "with_payload_fields",
    "payload_status",
    "strip_stars",
    "clean_recipe_tag",
    "lower_key",
    "norm_key",
    "epoch_seconds",
    "seconds_crossed",
]
