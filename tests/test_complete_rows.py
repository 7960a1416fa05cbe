"""Tables stored as folders, incomplete JSON, and postcodes that end in a line break."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forecourt.functions.text import CANONICAL_POSTCODE, complete_json
from forecourt.operators.lookups import extract_responses
from forecourt.plans.consolidate import consolidate_all_prices
from forecourt.sources.documents import parse_documents
from forecourt.streaming.consolidate import consolidate_stream


@pytest.mark.parametrize("files", [1, 3])
def test_stream_reads_a_table_stored_as_a_folder(spark, small_dir, tmp_path, files):
    rows = spark.read.parquet(f"{small_dir}/price_snapshots.parquet").limit(500)
    rows.repartition(files).write.parquet(str(tmp_path / "price_snapshots.parquet"))
    streamed, whole = consolidate_stream(spark, str(tmp_path)), consolidate_all_prices(spark, str(tmp_path))
    assert streamed.count() == whole.count() > 0
    assert streamed.select(*whole.columns).exceptAll(whole).isEmpty()


GOOD = '{"stations": [{"site_id": "a"}]}'


@pytest.mark.parametrize("body", [f"{GOOD} junk", f"{GOOD}{GOOD}", GOOD + "}", f"{GOOD}<html></html>", "{'stations': []}", '{"stations": [NaN]}', GOOD[:-1], "", f"{GOOD},{GOOD}"])
def test_only_one_complete_json_value_counts(spark, body):
    row = spark.createDataFrame([(1, 200, body), (2, 200, f" {GOOD}\n")], "fetch_id int, status int, body string")
    assert [r.ok for r in row.orderBy("fetch_id").select(complete_json("body").alias("ok")).collect()] == [False, True]
    assert {r.fetch_id: r.accepted for r in parse_documents(row).collect()} == {1: False, 2: True}


def test_lookup_answer_with_text_after_it_is_malformed(spark):
    body = '{"status": 200, "result": {"admin_district": "X", "postcode": "QA1 1AB"}}'
    rows = spark.createDataFrame([("a", 200, body), ("b", 200, body + " x")], "postcode string, status int, body string")
    assert {r.postcode: r.City for r in extract_responses(rows).collect()} == {"a": "X", "b": None}


def test_postcode_with_a_line_break_is_not_canonical(spark):
    rows = spark.createDataFrame([("QA1 1AB",), ("QA1 1AB\n",)], "p string")
    assert rows.where(F.col("p").rlike(CANONICAL_POSTCODE)).count() == 1
