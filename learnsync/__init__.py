"""Incremental learner, course and enrollment sync from a learning system to a CRM, on Spark.

The package reads landed listings, detail responses and CRM acknowledgements as DataFrames,
selects what changed since the stored watermark, normalizes dates and course codes, resolves
courses against a template catalog, reconciles the result with persistent id maps and writes
create, update and association payloads to an outbox.  State (id maps, catalog, watermark) is
versioned so that a run either commits as a whole or can be repeated.

Sub-packages:

* ``functions`` -- column expressions (integer text, dates, sessions, codes, HTML entities, JSON).
* ``sources``   -- typed scans of the landed tables and of the JSON bodies inside them.
* ``operators`` -- DataFrame-in, DataFrame-out steps of a run.
* ``plans``     -- whole jobs: staging, planning, outbox, state, and one callable per report.
* ``streaming`` -- the same work as Structured Streaming queries over landed files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
