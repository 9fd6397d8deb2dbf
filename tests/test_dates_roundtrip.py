"""Random wall times written in every accepted spelling read back as the same epoch ms."""

from __future__ import annotations

import datetime as dt
import random

from learnsync.functions.dates import with_epoch_ms

EPOCH = dt.datetime(1970, 1, 1)


def spellings(t: dt.datetime, rng: random.Random) -> list[tuple[str, int]]:
    ms = int((t - EPOCH).total_seconds()) * 1000
    day_ms = int((t.replace(hour=0, minute=0, second=0) - EPOCH).total_seconds()) * 1000
    minute_ms = int((t.replace(second=0) - EPOCH).total_seconds()) * 1000
    hour12 = t.hour % 12 or 12
    out = [
        (f"{t:%Y-%m-%d}", day_ms),
        (f"{t:%Y-%m-%dT%H:%M:%S}", ms),
        (f"{t:%Y-%m-%dT%H:%M:%S}.{rng.randrange(0, 999999):06d}", ms),
        (f"{t:%Y-%m-%dT%H:%M:%S}{rng.choice(['Z', '+05:30', '-04:00'])}", ms),
        (f"{t:%Y-%m-%d %H:%M:%S}", ms),
        (f"{t.month}/{t.day}/{t.year}", day_ms),
        (f"{t.month:02d}/{t.day:02d}/{t.year}, {t:%H:%M:%S}", ms),
        (f"{t:%B} {t.day}, {t.year} {hour12}:{t.minute:02d} {'AM' if t.hour < 12 else 'PM'}", minute_ms),
        (f"{t:%B}".upper() + f" {t.day}, {t.year} {hour12}:{t.minute:02d} {'am' if t.hour < 12 else 'pm'}", minute_ms),
        (f"  {int((t - EPOCH).total_seconds())} ", ms),
    ]
    if t.day > 12:
        out.append((f"{t.day}/{t.month}/{t.year}, {t:%H:%M:%S}", ms))
    return out


def test_every_spelling_round_trips(spark):
    rng = random.Random(5)
    cases = []
    for _ in range(300):
        t = dt.datetime(1990, 1, 1) + dt.timedelta(seconds=rng.randrange(0, 40 * 365 * 86400))
        cases.extend(spellings(t, rng))
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "i int, v string")
    got = {r.i: (r.ms, r.bad) for r in with_epoch_ms(df, "v", "ms", "bad").collect()}
    wrong = [(cases[i][0], got[i], cases[i][1]) for i in range(len(cases)) if got[i] != (cases[i][1], False)]
    assert not wrong, wrong[:5]
