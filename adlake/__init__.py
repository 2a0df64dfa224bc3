"""adlake: Spark jobs for advertising data.

The package loads landed ad-platform documents (daily and hourly insights, polled entities, report job
events, completion webhooks and raw API replies), turns them into typed keyed tables with
insert-or-replace semantics, and builds spend, click and install reports from them, in batch and with
Structured Streaming.

Layers:

* ``adlake.functions``  -- column expressions (JSON fields, ad names, store URLs, actions, dates, targeting).
* ``adlake.operators``  -- DataFrame operators (latest row per key, change detection, upserts, dead letters).
* ``adlake.sources``    -- landed tables, API reply decoding, the paged API reader and JDBC helpers.
* ``adlake.plans``      -- the jobs: each takes ``(spark, root)`` and returns a DataFrame.
* ``adlake.streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
