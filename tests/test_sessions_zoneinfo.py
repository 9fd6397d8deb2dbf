"""Live-session conversion checked against Python's zoneinfo over many wall times.

Standard time is taken both in autumn overlaps and in spring gaps: of the two offsets a wall
time can be read with, the smaller (standard) one.
"""

from __future__ import annotations

import datetime as dt
import random
from zoneinfo import ZoneInfo

from learnsync.functions.dates import with_session_time

NEW_YORK = ZoneInfo("America/New_York")
LABELS = {-5 * 3600: "EST", -4 * 3600: "EDT"}


def expected(wall: dt.datetime) -> tuple[int, str]:
    offsets = [wall.replace(tzinfo=NEW_YORK, fold=f).utcoffset().total_seconds() for f in (0, 1)]
    offset = int(min(offsets))
    epoch = int((wall - dt.datetime(1970, 1, 1)).total_seconds()) - offset
    return epoch * 1000, f"{wall:%H:%M:%S} {LABELS[offset]}"


def wall_times() -> list[dt.datetime]:
    rng = random.Random(11)
    times = [dt.datetime(2020, 1, 1) + dt.timedelta(minutes=rng.randrange(0, 11 * 365 * 24 * 60)) for _ in range(400)]
    for year in range(2020, 2031):
        for month, day_range in ((3, range(8, 15)), (11, range(1, 8))):
            for day in day_range:
                if dt.date(year, month, day).weekday() == 6:
                    for minute in range(0, 180, 7):
                        times.append(dt.datetime(year, month, day, 0, 30) + dt.timedelta(minutes=minute))
    return times


def test_sessions_match_zoneinfo(spark):
    times = wall_times()
    df = spark.createDataFrame([(i, f"{t:%Y-%m-%d %H:%M:%S}") for i, t in enumerate(times)], "i int, v string")
    got = {r.i: (r.ms, r.label) for r in with_session_time(df, "v", "ms", "label", "bad").collect()}
    mismatches = [(times[i], got[i], expected(times[i])) for i in range(len(times)) if got[i] != expected(times[i])]
    assert not mismatches, mismatches[:5]
