"""Parsing fetched feed documents: shapes, number forms and failures.

Bodies here are invented for the tests, including the broken ones.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from forecourt.operators import ingest as ops
from forecourt.sources.documents import parse_documents
from tests import fixtures as fx


def _parse(spark, bodies, status=200):
    rows = [(i, "alpha", f"https://alpha.invalid/{i}", fx.DAY1,
             dt.datetime(2024, 3, 1, 6, i), status, b) for i, b in enumerate(bodies)]
    return parse_documents(fx.fetches(spark, rows))


def _flat(spark, body):
    docs = _parse(spark, [body])
    return ops.flatten_station(ops.explode_stations(docs, ["fetch_id"]), ["fetch_id", "pos"]).collect()


@pytest.mark.parametrize("body", ['{"stations": []}', '{"stations": null}', "{}"])
def test_no_stations(spark, body):
    d = _parse(spark, [body]).first()
    assert d["parsed"] and d["reason"] == "no_stations" and not d["accepted"]
    assert _flat(spark, body) == []


def test_null_element_gives_one_empty_row(spark):
    rows = _flat(spark, '{"stations": [null]}')
    assert len(rows) == 1
    assert all(v is None for k, v in rows[0].asDict().items() if k not in ("fetch_id", "pos"))
    assert _parse(spark, ['{"stations": [null]}']).first()["accepted"]


@pytest.mark.parametrize("price", ["140", '"140"', '" 140 "', "140.0", "1.4e2"])
def test_numbers_and_quoted_numbers(spark, price):
    rows = _flat(spark, '{"stations": [{"prices": {"B7": %s}}]}' % price)
    assert rows[0]["B7"] == 140.0


@pytest.mark.parametrize("value", ['"n/a"', '""', '"NaN"', "true", '{"v": 1}', '"1,5"'])
def test_bad_values_give_null_and_keep_the_row(spark, value):
    rows = _flat(spark, '{"stations": [{"site_id": "S", "location": {"latitude": %s, '
                        '"longitude": -1}}]}' % value)
    assert len(rows) == 1 and rows[0]["latitude"] is None and rows[0]["longitude"] == -1.0


def test_price_keys_are_case_sensitive_and_extra_keys_ignored(spark):
    rows = _flat(spark, '{"stations": [{"prices": {"b7": 140.0, "E5": 150, "LPG": 80}}]}')
    assert rows[0]["B7"] is None and rows[0]["E5"] == 150.0


def test_pretty_printed_equals_one_line(spark):
    doc = {"last_updated": "01/03/2024 05:00:00", "stations": [fx.A1, {"site_id": "X", "postcode": None}]}
    one, pretty = json.dumps(doc), json.dumps(doc, indent=4)
    assert _flat(spark, one) == [r for r in _flat(spark, pretty)]
    d = _parse(spark, [pretty]).first()
    assert d["last_updated"] == "01/03/2024 05:00:00" and d["n_stations"] == 2


@pytest.mark.parametrize("body,reason", [
    ("<html><body>Maintenance</body></html>", "not_json"),
    ('{"stations": [{"site_id": "A"}, {"site_id": "B', "not_json"),
    (None, "not_json"),
    ("[1, 2]", "no_stations"),
    ('"text"', "no_stations"),
    ('{"stations": "x"}', "no_stations"),
    ('{"stations": {"site_id": "A"}}', "no_stations"),
])
def test_unloadable_documents(spark, body, reason):
    assert _parse(spark, [body]).first()["reason"] == reason


def test_valid_object_with_odd_stations_shape_is_still_parsed(spark):
    d = _parse(spark, ['{"last_updated": 5, "stations": "x"}']).first()
    assert d["parsed"] and d["last_updated"] == "5" and d["n_stations"] is None


def test_non_200_is_not_parsed(spark):
    d = _parse(spark, ['{"stations": [{"site_id": "A"}]}'], status=503).first()
    assert d["reason"] == "status" and d["stations"] is None


def test_first_accepted_fetch_wins(spark):
    good1 = json.dumps({"stations": [{"site_id": "first"}]})
    good2 = json.dumps({"stations": [{"site_id": "second"}]})
    rows = [
        (1, "alpha", "u", fx.DAY1, dt.datetime(2024, 3, 1, 5), 503, None),
        (2, "alpha", "u", fx.DAY1, dt.datetime(2024, 3, 1, 6), 200, "<html>"),
        (3, "alpha", "u", fx.DAY1, dt.datetime(2024, 3, 3, 6), 200, good2),
        (4, "alpha", "u", fx.DAY1, dt.datetime(2024, 3, 2, 6), 200, good1),
    ]
    used = ops.first_accepted(parse_documents(fx.fetches(spark, rows))).collect()
    assert [r["fetch_id"] for r in used] == [4]


def test_landed_files_read_whole(spark, tmp_path):
    from forecourt.sources.documents import read_landed_documents

    doc = {"last_updated": "01/03/2024 05:00:00", "stations": [fx.A1, {"site_id": "X", "postcode": None}]}
    (tmp_path / "one.json").write_text(json.dumps(doc))
    (tmp_path / "pretty.json").write_text(json.dumps(doc, indent=2))
    landed = read_landed_documents(spark, str(tmp_path / "*.json"), "alpha", fx.DAY1)
    docs = parse_documents(landed).collect()
    assert len(docs) == 2 and all(d["accepted"] and d["n_stations"] == 2 for d in docs)
    flat = ops.flatten_station(ops.explode_stations(parse_documents(landed), ["source_url"]),
                               ["source_url", "pos"]).collect()
    by_file = {}
    for r in flat:
        by_file.setdefault(r["source_url"].rsplit("/", 1)[-1], []).append(
            tuple(v for k, v in r.asDict().items() if k != "source_url"))
    assert sorted(by_file["one.json"]) == sorted(by_file["pretty.json"])
