"""JDBC options and incremental replication, with the database reader and writer replaced by in-memory
tables (no database is started)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from adlake.sources.jdbc import Database, Split, read_options, replicate_tables, write_options


def test_options():
    pg = Database("target", "jdbc:postgresql://db/ads", {"user": "u"})
    assert write_options(pg, "ad_sets")["stringtype"] == "unspecified"
    assert "stringtype" not in write_options(Database("d", "jdbc:derby:memory:x"), "t")
    opts = read_options(pg, "insights", Split("id", "1", "1000", 8))
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("id", "1", "1000", "8")
    assert opts["user"] == "u" and opts["dbtable"] == "insights"


def test_replication_copies_only_rows_after_the_last_copy(spark):
    # The two source databases and their rows are made up for the test.
    def rows(*items):
        return spark.createDataFrame(
            [(i, doc, dt.datetime(2024, 1, d)) for i, doc, d in items], "id bigint, json string, updated_at timestamp"
        )

    data = {
        ("games", "config"): rows((1, '{"a": 1}', 1), (2, '{"b": [1, 2]}', 2)),
        ("orders", "config"): rows((7, '{"c": null}', 3)),
    }
    written: dict = {}

    def read(_spark, db, table):
        return data[(db.name, table)]

    def write(df, db, table):
        written.setdefault((db.name, table), []).extend(sorted(tuple(r) for r in df.collect()))

    sources = [Database("games", "jdbc:postgresql://a/g"), Database("orders", "jdbc:postgresql://b/o")]
    target = Database("target", "jdbc:postgresql://c/t")
    log_path = os.path.join(tempfile.mkdtemp(prefix="copy-log-"), "log")

    first = {(r["source"], r["table"]): r["rows"] for r in replicate_tables(spark, sources, target, ["config"], "updated_at", log_path, read=read, write=write).collect()}
    assert first == {("games", "config"): 2, ("orders", "config"): 1}
    assert [r[0] for r in written[("target", "config")]] == [1, 2, 7]

    # One source gains a changed row and an old one; only the row after the last copy is copied.
    data[("games", "config")] = data[("games", "config")].unionByName(rows((2, '{"b": [2, 1]}', 5), (3, '{"old": 1}', 1)))
    second = replicate_tables(spark, sources, target, ["config"], "updated_at", log_path, read=read, write=write).collect()
    assert {(r["source"], r["rows"]) for r in second} == {("games", 1), ("orders", 0)}
    assert written[("target", "config")][-1] == (2, '{"b": [2, 1]}', dt.datetime(2024, 1, 5))
    until = {r["source"]: r["copied_until"] for r in second}
    assert until == {"games": dt.datetime(2024, 1, 5), "orders": dt.datetime(2024, 1, 3)}
    assert spark.read.parquet(log_path).where(F.col("source") == "games").count() == 2
