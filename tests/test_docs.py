"""Raw document ingestion on made-up documents covering key drift and bad input."""

import datetime as dt
import json

from telemetrix.sources import ping_docs

# Made-up documents for the test; ids and values are invented.
DOCS = [
    ("d1", json.dumps({"_id": "a1", "user_id": 5, "device": "dev1", "updatedAt": "2024-01-02T03:04:05.678Z",
                       "battery": "", "battery-level": "55", "Speed": 1.5, "speed": None,
                       "Memory Used": "100", "memory-used": "7", "os-version": "11", "os_version": "9",
                       "battery-state": "charging", "Pin Or Fingerprint Set": "yes"})),
    ("d2", json.dumps({"id": "a2", "user_id": "6", "updatedat": {"$date": "2024-01-02T10:00:00Z"},
                       "latitude": "12.5", "longitude": "abc", "Disk Total": 64000})),
    ("d3", json.dumps({"_id": "a3", "user_id": 7, "updatedAt": "2024-01-02 23:59:59"})),
    ("d4", json.dumps({"_id": "a4", "updatedAt": "N/A"})),
    ("d5", json.dumps({"_id": "a5", "updatedAt": "0000-00-00 00:00:00"})),
    ("d6", '{"_id": "a6", "updatedAt": "2024-01-0'),
    ("d7", json.dumps([1, 2])),
    ("d3", json.dumps({"_id": "a3", "user_id": 7, "updatedAt": "2024-01-02 23:59:59"})),
    ("d8", json.dumps({"_id": "a8", "updatedAt": "", "updatedat": "2024-01-05T06:07:08"})),
]


def frame(spark):
    return spark.createDataFrame(DOCS, "doc_id string, body string")


def test_ingest_spellings_and_types(spark):
    rows = {r["_id"]: r for r in ping_docs.ingest_ping_docs(frame(spark)).collect()}
    assert set(rows) == {"a1", "a2", "a3", "a8"}
    a1 = rows["a1"]
    assert a1.updatedAt == dt.datetime(2024, 1, 2, 3, 4, 5, 678000)
    assert a1.battery == 55.0
    assert a1.speed == 1.5
    assert a1.memory_used == 7.0
    assert a1.os_version == "11"
    assert a1.battery_state == "charging"
    assert a1.pin_or_fingerprint_set == "yes"
    a2 = rows["a2"]
    assert a2.user_id == 6 and a2.updatedAt == dt.datetime(2024, 1, 2, 10, 0, 0)
    assert a2.latitude == 12.5 and a2.longitude is None and a2.disk_total == 64000.0
    assert rows["a8"].updatedAt == dt.datetime(2024, 1, 5, 6, 7, 8)


def test_rejects_with_reasons(spark):
    got = sorted((r.doc_id, r.reason) for r in ping_docs.ping_rejects(frame(spark)).collect())
    assert got == [("d4", "no_timestamp"), ("d5", "no_timestamp"), ("d6", "bad_json"), ("d7", "bad_json")]


def test_key_census(spark):
    got = {r.key: (r.n_docs, r.canonical) for r in ping_docs.doc_key_census(frame(spark)).collect()}
    assert got["Memory Used"] == (1, "memory_used")
    assert got["updatedat"] == (2, "updatedAt")
    assert got["id"] == (1, "_id")
    assert got["_id"] == (6, "_id")
    assert got["Disk Total"] == (1, "disk_total")


def test_only_whole_numbers_and_whole_objects_count(spark):
    # Made-up bodies: the first spelling with any text decides; numbers and objects must be complete.
    docs = spark.createDataFrame([
        ("n1", '{"_id": "n1", "updatedAt": "2024-01-02 00:00:00", "battery": "abc", "battery-level": "55", "speed": "12d"}'),
        ("n2", '{"_id": "n2", "updatedAt": "2024-01-02 00:00:00", "speed": "1.5e1", "user_id": "7.0"} junk'),
        ("n3", '{"_id": "n3", "updatedAt": "2024-01-02 00:00:00", "speed": "1.5e1", "user_id": "7.0"}'),
    ], "doc_id string, body string")
    rows = {r["_id"]: r for r in ping_docs.ingest_ping_docs(docs).collect()}
    assert set(rows) == {"n1", "n3"}
    assert rows["n1"].battery is None and rows["n1"].speed is None
    assert rows["n3"].speed == 15.0 and rows["n3"].user_id == 7
    assert [(r.doc_id, r.reason) for r in ping_docs.ping_rejects(docs).collect()] == [("n2", "bad_json")]


def test_latest_version_replaces_the_whole_row(spark):
    at = '"updatedAt": "2024-01-02 00:00:00"'
    # Made-up versions of four documents.
    docs = spark.createDataFrame([
        ("a", '{"__v": 10, "battery": 1, %s}' % at), ("a", '{"__v": 9, "battery": 2, "brand": "x", %s}' % at),
        ("a", '{"__v": 11, "battery": 3}'), ("b", '{"__v": "7", "battery": 4, %s}' % at),
        ("b", '{"__v": -1, "battery": 5, %s}' % at), ("c", '{"battery": 6, %s}' % at),
        ("c", '{"battery": 7, "updatedAt": "2024-01-03 00:00:00"}'), ("d", "{"),
    ], "doc_id string, body string")
    latest = ping_docs.latest_documents(docs)
    assert sorted((r["_id"], r.battery, r.brand) for r in latest.collect()) == [("a", 1, None), ("b", 5, None), ("c", 7, None)]
    store = latest.where("_id = 'a'").selectExpr("* except (brand, _id)", "'old' as brand", "explode(array('a', 'z')) as _id")
    once = ping_docs.upsert_pings(store, latest)
    assert sorted((r["_id"], r.brand) for r in once.collect()) == [("a", None), ("b", None), ("c", None), ("z", "old")]
    assert once.exceptAll(ping_docs.upsert_pings(once, latest)).count() == 0
