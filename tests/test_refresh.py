"""Marts refreshed delivery by delivery against the same marts computed at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from deskware import jobs
from deskware.plans import refresh
from deskware.sources import Feeds
from deskware.sources.runs import Run, labels
from deskware.testing import diff_frames


def _check_all(spark, run, feeds_dir) -> None:
    for name in ("broker_sales_per_month", "broker_ranking", "team_sales_per_day", "team_sales_per_month", "team_ranking",
                 "broker_salaries", "monthly_revenues", "monthly_gross_profits"):
        assert not diff_frames(run[f"marts/{name}"].toPandas(), getattr(jobs, name)(spark, feeds_dir).toPandas()), name


def test_deliveries_lead_to_the_marts_of_the_whole_log(spark, small_dir, scratch_dir):
    report = jobs.refresh_marts_by_delivery(spark, small_dir, scratch_dir).collect()
    calls = Feeds(spark, small_dir).call_log
    years = {r.y: r.n for r in calls.groupBy(F.year("received_at").alias("y")).agg(F.count("*").alias("n")).collect()}
    assert len(years) > 1 and {r.delivery: r.new_calls for r in report} == years and len(report) == 8 * len(years)
    _check_all(spark, Run(spark, scratch_dir), small_dir)
    # A delivery that is given again counts once.
    assert sorted(jobs.refresh_marts_by_delivery(spark, small_dir, scratch_dir).collect()) == sorted(report)
    assert len(labels(spark, scratch_dir)) == len(years)


def test_any_cut_of_the_log_leads_to_the_same_marts(spark, small_dir, scratch_dir):
    feeds = Feeds(spark, small_dir)
    for part in (0, 1):
        run = Run(spark, scratch_dir)
        # Identical calls follow each other, so this cut splits groups that earn one base.
        refresh.add_delivery(run, feeds, feeds.call_log.where(F.col("src_seq") % 2 == part))
        run.publish()
    _check_all(spark, run, small_dir)
