"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from adlake.functions.actions import ACTIONS_SCHEMA, action_map, first_action_value
from adlake.functions.adnames import AD_NAME_FIELDS, ad_name_parts
from adlake.functions.dates import date_chunks, hour_timestamp, lookback_start, strict_day
from adlake.functions.fingerprint import canonical_json, fingerprint_text
from adlake.functions.jsondoc import content_digest
from adlake.functions.links import link_channel, store_kind, store_package
from adlake.functions.targeting import TARGETING_SCHEMA, spec_key, targeting_clauses
from adlake.plans import entities

AD_NAMES = [
    ("AB1_TW_Video1_M_18x35_LAL", ("ab1", "tw", "video1", "m", 18, 35, "lal")),
    ("a,B_HK_圖片_0_013X65_Fans_v2_x", ("a,b", "hk", "圖片", "0", 13, 65, "fans")),
    ("AB_TW_V_F_40x20_A_", ("ab", "tw", "v", "f", 40, 20, "a")),
    ("AB_TW_V_m_18x35_A", (None,) * 7),
    ("A-B_TW_V_M_18x35_A", (None,) * 7),
    ("AB_TW_V_M_18x35", (None,) * 7),
    (" AB_TW_V_M_18x35_A", (None,) * 7),
    ("AB_TW_V_M_99999999999x35_A", ("ab", "tw", "v", "m", None, 35, "a")),
    ("AB_TW_V_M_18x35_A_line\nbreak", ("ab", "tw", "v", "m", 18, 35, "a")),
    (None, (None,) * 7),
]


def test_ad_name_parts(spark):
    df = spark.createDataFrame([(n,) for n, _ in AD_NAMES], "name string")
    parts = ad_name_parts(F.col("name"))
    got = {r["name"]: tuple(r[f] for f in AD_NAME_FIELDS) for r in df.select("name", *[parts[f].alias(f) for f in AD_NAME_FIELDS]).collect()}
    for name, expected in AD_NAMES:
        assert got[name] == expected, name


URLS = [
    ("http://play.google.com/store/apps/details?id=com.example.a_1", "play", "com.example.a_1"),
    ("https://itunes.apple.com/app/id123", "itunes", "id123"),
    ("https://itunes.apple.com/app/", "itunes", ""),
    ("https://play.google.com/store/apps/details?id=com.example.a", None, None),
    ("https://itunes.apple.com/tw/app/id123", None, None),
    ("http://play.google.com/store/apps/details?id=com.a&hl=en", None, None),
    ("https://itunes.apple.com/app/id123\n", None, None),
]

LINKS = [
    ("https://example.com/?a=1&g=Ab&ch=Fb1", "Ab", "Fb1"),
    ("https://example.com/?a=1&g=ab&x=2&ch=fb&y=3", "ab&x=2", "fb&y=3"),
    ("https://example.com/?g=ab&ch=fb", None, None),
    ("https://example.com/?a=1&g=1b&ch=fb", None, None),
    (None, None, None),
]


def test_store_urls(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in URLS], "url string")
    got = {r[0]: (r[1], r[2]) for r in df.select("url", store_kind(F.col("url")), store_package(F.col("url"))).collect()}
    for url, kind, package in URLS:
        assert got[url] == (kind, package), url


def test_tracking_links(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in LINKS], "link string")
    ch = link_channel(F.col("link"))
    got = {r[0]: (r[1], r[2]) for r in df.select("link", ch["code"], ch["channel"]).collect()}
    for link, code, channel in LINKS:
        assert got[link] == (code, channel), link


ACTIONS = [
    (None, {}, None, None),
    ([], {}, None, None),
    ([("link_click", "3"), ("link_click", "5")], {"link_click": 5}, 3, None),
    ([("mobile_app_install", "2")], {"mobile_app_install": 2}, None, 2),
    ([("like", "1.9")], {"like": 1}, None, None),
    ([("like", "n/a")], {"like": 0}, None, None),
    ([("like", "-2.7"), ("Link_Click", "4")], {"like": -2, "Link_Click": 4}, None, None),
]


def test_action_maps(spark):
    rows = [(i, a) for i, (a, _, _, _) in enumerate(ACTIONS)]
    df = spark.createDataFrame(rows, f"i int, actions {ACTIONS_SCHEMA}")
    out = df.select(
        "i",
        action_map(F.col("actions")).alias("m"),
        first_action_value(F.col("actions"), "link_click").alias("click"),
        first_action_value(F.col("actions"), "mobile_app_install").alias("install"),
    ).collect()
    for r in out:
        _, m, click, install = ACTIONS[r["i"]]
        assert (dict(r["m"]), r["click"], r["install"]) == (m, click, install)


def test_dates(spark):
    df = spark.createDataFrame(
        [("2024-01-02", "13:00:00 - 13:59:59"), ("2024-02-30", "01:00:00 - 01:59:59"), ("2024-1-02", "00:00:00"),
         ("2024-01-02", "24:00:00 - 24:59:59"), ("2024-01-02", None)],
        "d string, h string",
    )
    got = df.select(strict_day(F.col("d")).alias("day"), hour_timestamp(strict_day(F.col("d")), F.col("h")).alias("t")).collect()
    assert got[0]["day"] == dt.date(2024, 1, 2) and got[0]["t"] == dt.datetime(2024, 1, 2, 13)
    assert got[1]["day"] is None and got[2]["day"] is None
    assert got[3]["t"] is None and got[4]["t"] is None


@pytest.mark.parametrize(
    "start,end,chunks",
    [
        ("2024-01-01", "2024-01-31", [("2024-01-01", "2024-01-15"), ("2024-01-16", "2024-01-30"), ("2024-01-31", "2024-01-31")]),
        ("2024-01-01", "2024-01-15", [("2024-01-01", "2024-01-15")]),
        ("2024-03-05", "2024-03-05", [("2024-03-05", "2024-03-05")]),
        ("2024-03-05", "2024-03-01", []),
    ],
)
def test_date_chunks(spark, start, end, chunks):
    df = spark.range(1).select(F.explode(date_chunks(F.to_date(F.lit(start)), F.to_date(F.lit(end)), 15)).alias("c"))
    got = [(str(r["c"]["chunk_from"]), str(r["c"]["chunk_to"])) for r in df.collect()]
    assert got == chunks


def test_chunks_tile_their_range(spark):
    df = spark.range(0, 400, 7).select(
        F.date_add(F.to_date(F.lit("2024-01-01")), F.col("id").cast("int")).alias("a"),
        F.date_add(F.to_date(F.lit("2024-01-01")), (F.col("id") * 3 + 5).cast("int")).alias("b"),
    )
    rows = df.select("a", "b", date_chunks(F.col("a"), F.col("b"), 15).alias("c")).collect()
    for r in rows:
        days = []
        for c in r["c"]:
            assert (c["chunk_to"] - c["chunk_from"]).days <= 14
            days.extend(c["chunk_from"] + dt.timedelta(k) for k in range((c["chunk_to"] - c["chunk_from"]).days + 1))
        assert days == [r["a"] + dt.timedelta(k) for k in range((r["b"] - r["a"]).days + 1)]


def test_lookback_windows(spark):
    row = spark.range(1).select(
        lookback_start(F.to_date(F.lit("2024-03-31")), "monthly").alias("m"),
        lookback_start(F.to_date(F.lit("2024-03-31")), "daily").alias("d"),
    ).first()
    assert row["m"] == dt.date(2024, 2, 29) and row["d"] == dt.date(2024, 3, 30)
    with pytest.raises(ValueError):
        lookback_start(F.lit(None), "weekly")
    with pytest.raises(ValueError):
        date_chunks(F.lit(None), F.lit(None), 0)


A = {"id": "1", "name": "a"}
B = {"id": "2", "name": "b"}
A2 = {"id": "1", "name": "a renamed"}
TARGETING = [
    ({"interests": [A, B]}, 1),
    ({"interests": [B, A, A], "age_min": 18}, 1),
    ({"flexible_spec": [{"interests": [B, A]}]}, 1),
    ({"interests": [A, B], "flexible_spec": [{"interests": [A, B]}]}, 1),
    ({"interests": [A], "behaviors": [B]}, 2),
    ({"flexible_spec": [{"behaviors": [B]}, {"interests": [A]}]}, 2),
    ({"flexible_spec": [{"interests": [A], "behaviors": [B]}]}, 3),
    ({"interests": [A2, B]}, 4),
    ({"interests": []}, 5),
    ({"flexible_spec": [{}]}, 6),
    ({"education_statuses": [2, 4]}, 7),
    ({"education_statuses": [4, 2, 2]}, 7),
    (None, None),
    ({"age_min": 18}, None),
    ({"flexible_spec": []}, None),
]


def test_targeting_identity(spark):
    rows = [(i, None if t is None else json.dumps({"targeting": t})) for i, (t, _) in enumerate(TARGETING)]
    df = spark.createDataFrame(rows, "i int, json string")
    t = F.from_json(F.col("json"), f"targeting {TARGETING_SCHEMA}")["targeting"]
    keys = df.select("i", spec_key(F.when(t.isNotNull(), targeting_clauses(t)).otherwise(F.array().cast("array<string>"))).alias("k")).collect()
    by_label: dict = {}
    for r in keys:
        label = TARGETING[r["i"]][1]
        if label is None:
            assert r["k"] is None, TARGETING[r["i"]][0]
        else:
            by_label.setdefault(label, set()).add(r["k"])
    assert all(len(v) == 1 for v in by_label.values())
    assert len({next(iter(v)) for v in by_label.values()}) == len(by_label)


def test_fingerprints():
    same = ['{"a":1,"b":[1,2]}', '{ "b": [1, 2], "a": 1 }', '{"b":[1,2],"a":1}']
    assert len({fingerprint_text(s) for s in same}) == 1
    different = ['{"a":1.0,"b":[1,2]}', '{"a":1,"b":[2,1]}', '{"a":"1","b":[1,2]}', '{"a":1,"b":[1,2],"c":null}']
    prints = {fingerprint_text(s) for s in different} | {fingerprint_text(same[0])}
    assert len(prints) == len(different) + 1
    assert fingerprint_text('{"a":1') is None and fingerprint_text("NaN") is None
    assert fingerprint_text('"x"') is not None
    assert canonical_json('{"b": "é", "a": [true, null, 1e5]}') == '{"a":[true,null,1e5],"b":"é"}'


def test_documents_must_be_whole_json_objects(spark):
    whole = ['{"id":"1"}', ' {"id":"1", "n":1e2}\n', '{"id":"1","id":"1"}']
    keyless = ["{}", '{"id":7}', '{"id":null}', '{"id":""}', '{"id":["1"]}']
    broken = ['{"id":"1"} trailing', '{"id":"1"} {}', '{"id":"1"},{"id":"2"}', '{"id":"1"},"x":2', '{"id":"1"}]', '{"id":"1"}}', "{'id':'1'}"]
    broken += ['{"id":"1","x":NaN}', '{"id":"1","t":"a\tb"}', '{"id":"1"', '{"id":"1",}', '[{"id":"1"}]', '"id"', "null", "", "  "]
    rows = [(i, text) for i, text in enumerate([*whole, *keyless, *broken])]
    docs = spark.createDataFrame(rows, "seq long, json string").selectExpr(
        "seq", "'ad' feed", "'1' account_id", "1 snapshot", "current_timestamp() fetched_at", "json"
    )
    assert [r.id for r in entities.valid_entity_docs(docs).orderBy("seq").collect()] == ["1"] * len(whole)
    reasons = {r.seq: r.reason for r in entities.entity_dead_letters(docs).collect()}
    first, second = len(whole), len(whole) + len(keyless)
    assert reasons == {i: "no_key" if i < second else "unparseable" for i in range(first, len(rows))}


def test_fingerprints_of_deep_documents():
    deep = "[" * 50_000 + '{"b": 1.0, "a": "]"}' + "]" * 50_000
    assert canonical_json(deep) == "[" * 50_000 + '{"a":"]","b":1.0}' + "]" * 50_000
    for broken in (deep + "]", deep[1:], deep.replace("1.0", "NaN"), deep + " 1"):
        assert canonical_json(broken) is None


def test_content_digest_compares_numbers_by_value(spark):
    groups = [
        ["100", "1e2", "100.0", "1.0E+2", "10000e-2"],
        ["0.00001", "1e-5", "0.1e-4"],
        ["10000000000000000000000000", "1e25"],
        ["0", "0.0", "0e5", "-0"],
        ["1e300", "10E299"],
        ["1e-30", "0.1e-29"],
        ['"1e2"'],
        ['"100"'],
        ['"1.0E5 \\" 2.0"'],
        ['{"a": [1e1, "x.0"], "b": true}', '{"b":true,"a":[10,"x.0"]}'],
        ['{"a": ["x.0", 1e1], "b": true}'],
    ]
    rows = [(n, f'{{"v":{text}}}') for n, group in enumerate(groups) for text in group]
    found = spark.createDataFrame(rows, "n int, text string").select("n", content_digest(F.col("text"))).distinct().collect()
    assert len(found) == len({digest for _, digest in found}) == len(groups)
