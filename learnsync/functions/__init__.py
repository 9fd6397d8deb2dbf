"""Column expressions shared by the jobs; all run inside the JVM except ``decode_entities``."""

from learnsync.functions.codes import clean_template_label, split_course_code
from learnsync.functions.dates import with_wall_clock_parts, wall_clock_seconds, with_epoch_ms, with_epochs_ms, with_session_time
from learnsync.functions.html import decode_entities, decode_entities_by_value
from learnsync.functions.numbers import epoch_seconds_to_ms, parse_int

__all__ = [
    "clean_template_label",
    "split_course_code",
    "with_wall_clock_parts",
    "wall_clock_seconds",
    "with_epoch_ms",
    "with_epochs_ms",
    "with_session_time",
    "decode_entities",
    "decode_entities_by_value",
    "epoch_seconds_to_ms",
    "parse_int",
]
