"""Column expressions shared by the jobs.  Each returns a ``Column`` and stays JVM-side."""

from marquee.functions.time import (
    event_time, is_zoned, hour_window, utc_date, window_bounds, arrival_slot, seconds_between,
)
from marquee.functions.money import price_amount, display_price
from marquee.functions.avro import (
    frame_magic, frame_schema_id, strip_frame, decode_frame, decode_frames_by_topic, encode_frame, encode_record,
)
from marquee.functions.catalog_json import decode_json, parse_catalog_message

__all__ = [
    "event_time", "is_zoned", "hour_window", "utc_date", "window_bounds", "arrival_slot", "seconds_between",
    "price_amount", "display_price",
    "frame_magic", "frame_schema_id", "strip_frame", "decode_frame", "decode_frames_by_topic", "encode_frame", "encode_record",
    "parse_catalog_message", "decode_json",
]
