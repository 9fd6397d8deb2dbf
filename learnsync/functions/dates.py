"""Date texts of the learning system: epoch milliseconds and live-session wall times.

Every conversion is built from JVM expressions (regular expressions, ``try_make_timestamp_ntz``,
``from_utc_timestamp``) and does not depend on ``spark.sql.session.timeZone``.  A text is
validated against each spelling, split into its numbers once, and the results are derived from
those columns in following projections, which keeps the generated code small and each regular
expression evaluated once per value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month names, January first, as accepted in 'Month d, yyyy h:mm AM|PM' (any case).
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

# The accepted spellings, each validated as a whole before its numbers are read:
# yyyy-MM-dd, yyyy-MM-ddTHH:mm:ss with optional fraction and optional Z or +hh:mm,
# yyyy-MM-dd HH:mm:ss; a/b/yyyy with optional ', HH:mm:ss'; 'Month d, yyyy h:mm AM|PM'.
ISO = r"^\d{4}-\d{2}-\d{2}(?:T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?| \d{2}:\d{2}:\d{2})?\z"
ISO_OFFSET = r"(?:Z|[+-]\d{2}:\d{2})\z"
SLASHED = r"^\d{1,2}/\d{1,2}/\d{4}(?:, \d{2}:\d{2}:\d{2})?\z"
NAMED = r"(?i)^(?:" + "|".join(MONTH_NAMES) + r") \d{1,2}, \d{4} \d{1,2}:\d{2} (?:am|pm)\z"
# A validated text splits into its numbers (and month name, AM/PM) at these separators.
SEPARATORS = r"[^0-9A-Za-z]+|(?<=[0-9])[TZ]"
DIGITS = r"^[0-9]+\z"
ISO_KIND, SLASHED_KIND, NAMED_KIND = 1, 2, 3

# Live sessions are scheduled in this zone; each UTC offset it uses has a printed label.
SESSION_ZONE = "America/New_York"
SESSION_ZONE_LABELS = {-4 * 3600: "EDT", -5 * 3600: "EST"}


def _parts_columns(text: Column, kind_col: str, tokens_col: str) -> tuple[Column, Column, Column]:
    """The kind, token and parts expressions of one date text (see ``with_wall_clock_parts``)."""
    kind = (
        F.when(text.rlike(ISO), ISO_KIND)
        .when(text.rlike(SLASHED), SLASHED_KIND)
        .when(text.rlike(NAMED), NAMED_KIND)
    )
    tokens_expr = F.when(F.col(kind_col).isNotNull(), F.split(text, SEPARATORS))
    k, tokens = F.col(kind_col), F.col(tokens_col)

    def num(i: int) -> Column:
        return F.try_element_at(tokens, F.lit(i)).try_cast("int")

    zero = F.lit(0)
    month_name = F.lower(F.try_element_at(tokens, F.lit(1)))
    month_number = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), month_name).cast("int")
    pm = F.lower(F.try_element_at(tokens, F.lit(6))) == "pm"
    clock12 = num(4)
    hour12 = F.when((clock12 >= 1) & (clock12 <= 12), clock12 % 12 + F.when(pm, 12).otherwise(0))
    a, b = num(1), num(2)
    parts = F.struct(
        F.when(k == ISO_KIND, num(1)).otherwise(num(3)).alias("y"),
        F.when(k == ISO_KIND, num(2))
        .when(k == SLASHED_KIND, F.when(a <= 12, a).otherwise(b))
        .otherwise(month_number)
        .alias("mo"),
        F.when(k == ISO_KIND, num(3))
        .when(k == SLASHED_KIND, F.when(a <= 12, b).otherwise(a))
        .otherwise(num(2))
        .alias("d"),
        F.when(k == NAMED_KIND, hour12).otherwise(F.coalesce(num(4), zero)).alias("h"),
        F.coalesce(num(5), zero).alias("mi"),
        F.when(k == NAMED_KIND, zero).otherwise(F.coalesce(num(6), zero)).alias("s"),
        ((k == ISO_KIND) & text.rlike(ISO_OFFSET)).alias("has_offset"),
    )
    return kind, tokens_expr, F.when(k.isNotNull(), parts)


def with_wall_clock_parts_of(df: DataFrame, texts: dict[str, Column]) -> DataFrame:
    """Add, for each ``name -> text``, ``name``: ``struct(y, mo, d, h, mi, s, has_offset)``.

    A struct is NULL when no spelling matches.  Month first in ``a/b/yyyy`` unless ``a``
    exceeds 12; missing time parts are 0; 12-hour clocks are converted.  The kind and the
    tokens of every text are computed once, in their own columns (one projection for all texts
    per step), before the parts are read from them.
    """
    exprs = {name: _parts_columns(text, f"{name}_kind", f"{name}_tokens") for name, text in texts.items()}
    out = df.withColumns({f"{name}_kind": e[0] for name, e in exprs.items()})
    out = out.withColumns({f"{name}_tokens": e[1] for name, e in exprs.items()})
    out = out.withColumns({name: e[2] for name, e in exprs.items()})
    return out.drop(*[c for name in texts for c in (f"{name}_kind", f"{name}_tokens")])


def with_wall_clock_parts(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``: the parts struct of one trimmed date text."""
    return with_wall_clock_parts_of(df, {name: text})


def wall_clock_seconds(parts: Column) -> Column:
    """The wall clock of ``with_wall_clock_parts`` read as UTC, in epoch seconds; NULL if impossible."""
    stamp = F.try_make_timestamp_ntz(parts["y"], parts["mo"], parts["d"], parts["h"], parts["mi"], parts["s"])
    secs = (
        F.unix_date(stamp.cast("date")).cast("bigint") * 86400
        + parts["h"].cast("bigint") * 3600
        + parts["mi"].cast("bigint") * 60
        + parts["s"].cast("bigint")
    )
    return F.when(stamp.isNotNull() & (parts["s"] < 60), secs)


def with_epochs_ms(df: DataFrame, fields: list[tuple[str, str, str]]) -> DataFrame:
    """Add, for each ``(source, ms, bad)``, epoch milliseconds and an unreadable flag.

    Surrounding spaces are removed.  NULL or empty gives NULL and not bad; digits only are
    epoch seconds (``20220816`` is a time in 1970, never a date); an accepted date spelling is
    its wall clock read as UTC, dropping fraction and offset; anything else is NULL and bad.
    All fields share each projection.
    """
    texts = {source: F.trim(F.col(source)) for source, _, _ in fields}
    parts = {f"__{ms}_parts": texts[source] for source, ms, _ in fields}
    out = with_wall_clock_parts_of(df, parts)
    values = {}
    for source, ms, _ in fields:
        text = texts[source]
        values[ms] = (
            F.when(text.isNull() | (text == ""), F.lit(None).cast("bigint"))
            .when(text.rlike(DIGITS), F.try_multiply(text.try_cast("bigint"), F.lit(1000)))
            .otherwise(wall_clock_seconds(F.col(f"__{ms}_parts")) * 1000)
        )
    out = out.withColumns(values)
    flags = {bad: texts[source].isNotNull() & (texts[source] != "") & F.col(ms).isNull() for source, ms, bad in fields}
    return out.withColumns(flags).drop(*parts)


def with_epoch_ms(df: DataFrame, source: str, ms: str, bad: str) -> DataFrame:
    """Add ``ms`` (epoch milliseconds) and ``bad`` (unreadable) for the time text ``source``."""
    return with_epochs_ms(df, [(source, ms, bad)])


def _zone_offset(epoch_seconds: Column, zone: str) -> Column:
    """UTC offset in seconds of ``zone`` at an instant, independent of the session zone."""
    instant = F.timestamp_seconds(epoch_seconds)
    return F.unix_seconds(F.from_utc_timestamp(instant, zone)) - epoch_seconds


def with_session_time(
    df: DataFrame,
    source: str,
    ms: str,
    label: str,
    bad: str,
    zone: str = SESSION_ZONE,
    labels: dict[int, str] | None = None,
) -> DataFrame:
    """Add ``ms``, ``label`` and ``bad`` for the local wall time text ``source``.

    The text (trimmed) must be an accepted date spelling without an offset; digits, empty
    text, offsets and anything else are bad.  In an autumn overlap the wall time means
    standard time (the later instant); in a spring gap it is read with the standard offset.
    ``label`` is ``HH:mm:ss`` plus the name of the offset used.  NULL gives NULL and not bad.
    """
    labels = SESSION_ZONE_LABELS if labels is None else labels
    text = F.trim(F.col(source))
    parts, wall, offset = f"__{ms}_parts", f"__{ms}_wall", f"__{ms}_offset"
    out = with_wall_clock_parts(df, text, parts)
    out = out.withColumn(
        wall, F.when(~F.col(parts)["has_offset"], wall_clock_seconds(F.col(parts)))
    )
    w = F.col(wall)
    before = _zone_offset(w - 86400, zone)
    after = _zone_offset(w + 86400, zone)
    out = out.withColumns({f"{offset}_std": F.least(before, after), f"{offset}_dst": F.greatest(before, after)})
    standard, daylight = F.col(f"{offset}_std"), F.col(f"{offset}_dst")
    out = out.withColumn(
        offset,
        F.when(_zone_offset(w - standard, zone) == standard, standard)
        .when(_zone_offset(w - daylight, zone) == daylight, daylight)
        .otherwise(standard),
    )
    label_map = F.create_map(*[x for k, v in sorted(labels.items()) for x in (F.lit(k), F.lit(v))])
    p = F.col(parts)
    clock = F.format_string("%02d:%02d:%02d", p["h"], p["mi"], p["s"])
    finished = {
        ms: (w - F.col(offset)) * 1000,
        label: F.when(w.isNotNull(), F.concat_ws(" ", clock, F.element_at(label_map, F.col(offset).cast("int")))),
        bad: text.isNotNull() & w.isNull(),
    }
    return out.withColumns(finished).drop(parts, wall, offset, f"{offset}_std", f"{offset}_dst")
