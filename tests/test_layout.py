"""Wide rows are moved once and grouped in small tasks, with the same results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forecourt.operators import geography as geo
from forecourt.operators import history, layout, market, quality, stations
from forecourt.plans.consolidate import rebuild_prices
from forecourt.plans.warehouse import Warehouse
from forecourt.schema import FEED_SNAPSHOT_COLUMNS, SNAPSHOT_DDL
from tests.compare import spark_rows

DAYS = [dt.date(2024, 1, d) for d in range(1, 6)]


def snapshots(spark, sites=40):
    """Invented rows: every tenth site twice, every seventh without a postcode, most others with one default."""
    rows = [("alpha" if s % 2 else "beta", f"S{s}", "B", f"{s} High Street",
             None if s % 7 == 0 else "ZZ1 1AA" if s % 5 else f"ZZ2 {s}AA", 51.0, -1.0, 140.0 + s, None, 160.0, 130.0, day)
            for day in DAYS for s in range(sites) for _ in range(2 if s % 10 == 0 else 1)]
    return spark.createDataFrame(rows, "feed string, " + SNAPSHOT_DDL)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 20)


def run_plan(df):
    """The plan as it ran."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_a_dates_distinct_rows_are_divided_among_tasks(spark, small_tasks):
    snaps = snapshots(spark)
    got = history.consolidate(snaps)
    assert spark_rows(got) == spark_rows(snaps.drop("feed").distinct())
    assert got.count() == 200 and got.rdd.getNumPartitions() == 11
    assert largest_task(layout.by_date(snaps)) < 80


def test_dates_are_dealt_evenly(spark, monkeypatch):
    """Forty dates of 44 rows make twenty tasks of two dates each."""
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 88)
    days = spark.range(40).select(F.date_add(F.lit("2023-12-20"), F.col("id").cast("int")).alias("Dateofoccurance"))
    rows = snapshots(spark).filter("Dateofoccurance = '2024-01-01'").drop("Dateofoccurance").crossJoin(days)
    assert largest_task(layout.by_date(rows)) == 88


def test_many_rows_make_larger_tasks_before_more(spark, monkeypatch):
    """Beyond 200 tasks a shuffle sorts whole input splits in memory."""
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 1)
    assert history.consolidate(snapshots(spark, 80)).rdd.getNumPartitions() == 200
    assert stations.by_station(snapshots(spark, 80)).rdd.getNumPartitions() == 200
    monkeypatch.setattr(layout, "MOST_ROWS_PER_TASK", 2)
    assert stations.by_station(snapshots(spark, 80)).rdd.getNumPartitions() == 220


def test_consolidated_rows_are_shuffled_once(spark):
    assert run_plan(history.consolidate(snapshots(spark))).count("Exchange ") == 1


def test_consolidated_table_has_few_files_per_date(spark):
    wh = Warehouse.fresh(spark, "layout")
    assert rebuild_prices(wh, snapshots(spark)) == 200
    assert len(wh.read("prices").inputFiles()) == len(DAYS)


def test_only_rows_not_stored_are_added(spark, small_tasks):
    snaps = snapshots(spark)
    stored = history.consolidate(snaps.filter("site_id < 'S3'"))
    new = history.rows_to_add(snaps, stored)
    assert spark_rows(new) == spark_rows(history.consolidate(snaps.filter("site_id >= 'S3'")))
    assert run_plan(history.rows_to_add(snaps, snaps)).count("Exchange ") == 1


def test_station_rows_go_to_more_tasks_as_they_grow(spark, small_tasks):
    assert stations.by_station(snapshots(spark)).rdd.getNumPartitions() == 11
    assert stations.by_station(snapshots(spark, 80)).rdd.getNumPartitions() == 22


def test_copies_are_counted_after_the_shuffle(spark, small_tasks):
    report = quality.duplicate_report(snapshots(spark))
    assert {(r["feed"], r["n_rows"], r["n_distinct"], r["n_extra_copies"]) for r in report.collect()} == {
        ("alpha", 20, 20, 0), ("beta", 24, 20, 4)}


def test_prices_of_a_frequent_postcode_are_divided_among_tasks(spark):
    """Most rows share one postcode; a join that keeps them together reads them in one task."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"}
    answers = spark.createDataFrame([("ZZ1 1AA", "Ashby", "C", "R", "resolved")] + [
        (f"ZZ2 {s}AA", None, None, None, "rejected") for s in range(0, 40, 10)],
        "postcode string, City string, country string, region string, outcome string")
    outcomes = answers.groupBy("postcode").agg(*[F.max(c).alias(c) for c in answers.columns[1:]])
    snaps = snapshots(spark, 400).repartition(8)
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        placed = geo.enrich_from_outcomes(snaps, outcomes)
        assert "skew=true" in run_plan(placed)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert placed.filter("City = 'Ashby'").count() == snaps.filter("postcode = 'ZZ1 1AA'").count()


def test_cheapest_station_moves_one_row_per_station(spark):
    rows = snapshots(spark).select(*FEED_SNAPSHOT_COLUMNS[1:], F.lit("Ashby").alias("City"))
    best = market.cheapest_by_city(rows)
    assert {(r["grade"], r["min_price"], r["site_id"], r["n_stations"]) for r in best.collect()} == {
        ("B7", 140.0, "S0", 40), ("SDV", 160.0, "S0", 40), ("E10", 130.0, "S0", 40)}
    plan = best._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.rindex("Aggregate")
