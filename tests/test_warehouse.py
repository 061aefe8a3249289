"""Whole-warehouse behaviour: the load, reruns, guarded appends and deletes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deskware import jobs
from deskware.plans import dimensions as dims
from deskware.plans import warehouse
from deskware.sources import Feeds
from deskware.sources.runs import MAX_FOLDERS, ConflictError
from deskware.sources.tables import stored


def test_build_writes_every_table_and_reruns_cleanly(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/wh"
    first = {r.table_name: r.row_count for r in warehouse.build_warehouse(spark, small_dir, out).collect()}
    first_run = warehouse.current_run(spark, out)
    again = {r.table_name: r.row_count for r in warehouse.build_warehouse(spark, small_dir, out).collect()}
    assert first == again
    assert warehouse.current_run(spark, out) != first_run
    current = warehouse.read_warehouse(spark, out)
    assert {n: current[n].count() for n in warehouse.TABLE_KEYS} == again
    assert set(first) == set(warehouse.TABLE_KEYS)
    calls = spark.read.parquet(f"{small_dir}/call_log.parquet").count()
    assert first["dim_call"] == first["fact_call"] == calls
    f = Feeds(spark, small_dir)
    assert first["dim_investor"] == f.past_investors.count() + f.new_investors.count()


def test_published_marts_read_the_stored_tables(spark, small_dir, scratch_dir):
    warehouse.build_warehouse(spark, small_dir, scratch_dir)
    names = warehouse.register_marts(spark, scratch_dir, prefix="t_")
    for name in names:
        files = spark.table(name).inputFiles()
        assert files and all(scratch_dir in f for f in files), name
    top = spark.sql("SELECT month, t_highest_paid(month) AS b FROM t_monthly_gross_profits").collect()
    expected = {r.month: r.broker_id for r in jobs.highest_paid(spark, small_dir).collect()}
    assert top and all(expected.get(r.month) == r.b for r in top)


def test_nightly_run_stores_marts_and_repeats(spark, small_dir, scratch_dir):
    first = jobs.nightly_warehouse_run(spark, small_dir, scratch_dir).collect()
    assert sorted(first) == sorted(jobs.nightly_warehouse_run(spark, small_dir, scratch_dir).collect())
    total = {r.table_name: r.total for r in first}
    assert total["dim_call"] == total["broker_sales_per_month"]
    assert total["monthly_gross_profits"] == jobs.total_gross_profit(spark, small_dir).first().total_profit
    run = warehouse.Run(spark, scratch_dir)
    assert {r.table_name: r.row_count for r in first if r.layer == "mart"} == {
        m: run[f"marts/{m}"].count() for m in warehouse.MARTS}
    assert spark.sql("SELECT highest_paid(1) AS b").first().b == jobs.highest_paid(spark, small_dir, 1).first().broker_id


def _signups(spark, provider: str):
    """Made-up submissions: batch 1 is clean, batch 2 has one row at an unlisted provider."""
    return spark.createDataFrame(
        [(1, 1, "2024-01-01 10:00:00", "Ana", "Bel", f"ana@{provider}.com", "USA", "1-5551234", 1, "new"),
         (2, 2, "2024-01-02 10:00:00", "Bo", "Cy", f"bo@{provider}.com", "USA", "1-5551235", 1, "new"),
         (3, 2, "2024-01-02 10:01:00", "Di", None, "di@unlisted.com", "USA", "1-5551236", 1, "new")],
        "signup_id long, batch_id long, submitted_at string, first_name string, last_name string, email string, "
        "state string, phone string, annual_salary int, curr_status string",
    ).withColumn("submitted_at", F.to_timestamp("submitted_at"))


def test_appends_and_deletes_leave_the_stored_warehouse_whole(spark, small_dir, scratch_dir):
    warehouse.build_warehouse(spark, small_dir, scratch_dir)
    before = warehouse.read_warehouse(spark, scratch_dir)
    counts = {n: before[n].count() for n in warehouse.TABLE_KEYS}
    last = before["dim_investor"].agg(F.max("inv_id")).first()[0]
    signups = _signups(spark, before["approved_providers"].first().provider)
    assert before["states"].where("state_name = 'usa'").count() == 1

    verdicts = warehouse.write_guarded_append(spark, small_dir, signups, scratch_dir)
    assert {r.batch_id: r.accepted for r in verdicts.collect()} == {1: True, 2: False}
    more = signups.where("batch_id = 1").withColumns({"batch_id": F.lit(3).cast("long"), "first_name": F.lit("Eve")})
    verdicts = warehouse.write_guarded_append(spark, small_dir, signups.unionByName(more), scratch_dir)
    assert {r.batch_id: r.accepted for r in verdicts.collect()} == {1: True, 2: False, 3: True}
    run = warehouse.Run(spark, scratch_dir)
    assert sorted((r.inv_id, r.first_name) for r in run["dim_investor"].where(F.col("inv_id") > last).collect()) == [
        (last + 1, "Ana"), (last + 2, "Eve")]
    assert {(r.signup_id, r.reason) for r in run["rejected_signups"].collect()} == {(2, None), (3, "email_provider")}

    used = before["fact_call"].where("broker_id IS NOT NULL").join(before["dim_broker"], "broker_id").first().broker_id
    assert warehouse.write_broker_delete(spark, small_dir, scratch_dir, broker_id=used).count() == counts["fact_broker_team"]
    assert warehouse.Run(spark, scratch_dir)["reports/refused_deletes"].first().broker_id == used
    team = before["fact_broker_team"].first().team_id
    left = warehouse.write_broker_delete(spark, small_dir, scratch_dir, team_id=team)
    assert left.count() == before["fact_broker_team"].where(F.col("team_id") != team).count()
    idle = before["fact_broker_team"].limit(1).select(F.lit(team + 1).cast("long").alias("team_id"), F.lit(999999).cast("long").alias("broker_id"))
    change = warehouse.Run(spark, scratch_dir)
    change.append("fact_broker_team", idle)
    change.append("dim_broker", before["dim_broker"].limit(1).withColumn("broker_id", F.lit(999999).cast("long")))
    change.publish()
    left = warehouse.write_broker_delete(spark, small_dir, scratch_dir, broker_id=999999)
    assert left.where("broker_id = 999999").isEmpty() and left.where(F.col("team_id") == team).isEmpty()

    now = warehouse.read_warehouse(spark, scratch_dir)
    counts |= {"dim_investor": counts["dim_investor"] + 2, "dim_sales_team": counts["dim_sales_team"] - 1, "fact_broker_team": left.count()}
    assert {n: now[n].count() for n in warehouse.TABLE_KEYS} == counts
    for name in warehouse.register_marts(spark, scratch_dir, prefix="c_"):
        assert spark.table(name).count() > 0, name


def test_a_change_started_before_another_is_refused(spark, scratch_dir):
    rows = spark.range(3)
    first, second = warehouse.Run(spark, scratch_dir), warehouse.Run(spark, scratch_dir)
    first.replace("t", rows)
    first.publish()
    second.replace("t", rows)
    with pytest.raises(ConflictError):
        second.publish()
    for _ in range(MAX_FOLDERS + 1):
        first.append("t", rows)
    assert len(first.folders["t"]) < MAX_FOLDERS and first["t"].count() == 3 * (MAX_FOLDERS + 2)


def test_pending_changes_are_applied_once(spark, small_dir, scratch_dir):
    first = {(r.layer, r.table_name): r for r in jobs.apply_warehouse_changes(spark, small_dir, scratch_dir).collect()}
    tables = warehouse.read_warehouse(spark, scratch_dir)
    teams = {r.team_id for r in tables["dim_sales_team"].collect()}
    gone = dims.dim_sales_team(Feeds(spark, small_dir).brokers).agg(F.min("team_id")).first()[0]
    roster = dims.dim_broker(Feeds(spark, small_dir).brokers).agg(F.max("broker_id")).first()[0]
    assert gone not in teams
    added = first["warehouse", "dim_investor"]
    accepted = warehouse.Run(spark, scratch_dir)["signup_verdicts"].where("accepted").agg(F.sum("rows")).first()[0]
    assert added.rows_after - added.rows_before == accepted > 0
    assert first["mart", "broker_sales_per_month"].rows_after == first["mart", "broker_sales_per_month"].rows_before
    # A call of a broker left without a team counts under no team.
    by_team = jobs.marts.team_ranking(tables["call_trades"], tables["fact_broker_team"])
    assert first["mart", "team_ranking"].total_after == by_team.agg(F.sum("revenue")).first()[0]
    again = jobs.apply_warehouse_changes(spark, small_dir, scratch_dir, team_id=gone, broker_id=roster).collect()
    assert {(r.layer, r.table_name): (r.rows_after, r.total_after) for r in again} == {
        k: (r.rows_after, r.total_after) for k, r in first.items()}
    assert all(r.rows_before == r.rows_after for r in again)


def test_fee_income_is_kept_unless_calls_refer_to_new_investors(spark, scratch_dir):
    run = warehouse.Run(spark, scratch_dir, fresh=True)
    run.replace("fact_call", spark.createDataFrame([(7,), (None,)], "inv_id long"))
    cases = ((7, False), (6, False), (7, True))
    assert ["monthly_revenues" in warehouse.changed_marts(run, *case) for case in cases] == [False, True, True]
