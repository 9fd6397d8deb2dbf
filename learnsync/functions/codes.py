"""Course codes and template labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker that the learning system appends to the name of a template course.
TEMPLATE_MARKER = r"(?i) \(template\)"
# Suffix of a course code that marks a template course (compared case-sensitively).
TEMPLATE_SUFFIX = "T"


def split_course_code(code: Column) -> Column:
    """Split a course code into ``struct(template_code, suffix, is_template)``.

    Leading ASCII digits (the year) are removed; the rest is split at its last dash.  Without a
    dash the template code is empty and the suffix is the whole remainder, so ``7T`` is a
    template with an empty code.  A NULL code gives a NULL struct.
    """
    rest = F.regexp_replace(code, r"^[0-9]+", "")
    has_dash = F.instr(rest, "-") > 0
    template_code = F.when(has_dash, F.regexp_extract(rest, r"(?s)^(.*)-", 1)).otherwise(F.lit(""))
    suffix = F.substring_index(rest, "-", -1)
    return F.when(
        code.isNotNull(),
        F.struct(
            template_code.alias("template_code"),
            suffix.alias("suffix"),
            (suffix == F.lit(TEMPLATE_SUFFIX)).alias("is_template"),
        ),
    )


def clean_template_label(name: Column) -> Column:
    """Remove every space followed by ``(template)`` in any letter case; nothing else changes."""
    return F.regexp_replace(name, TEMPLATE_MARKER, "")
