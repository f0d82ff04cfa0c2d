"""Column expressions shared by the jobs: validation, JSON, calendar."""

from fareflow.functions.calendar import (
    hour_of_day,
    minute_of_hour,
    utc_date,
    utc_text,
)
from fareflow.functions.parsing import (
    parse_driver,
    parse_event_time,
    parse_number,
    strip_blanks,
)
from fareflow.functions.rides import (
    RIDE_SCHEMA,
    decode_ride,
    encode_ride,
    is_json_object,
)

__all__ = [
    "RIDE_SCHEMA",
    "decode_ride",
    "encode_ride",
    "is_json_object",
    "hour_of_day",
    "minute_of_hour",
    "parse_driver",
    "parse_event_time",
    "parse_number",
    "strip_blanks",
    "utc_date",
    "utc_text",
]
