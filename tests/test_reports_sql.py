"""Reports, labels and text cleaners against the SQL statements beside them.

They run on the sf0.01 tables and on the odd tables (nulls, repeated rows,
repeated keys).
"""

from __future__ import annotations

import pytest
from reviewlens.plans import dashboard_jobs


_CONNECTIONS = {}


def test_command_line_finds_jobs():
    from reviewlens import cli
    from reviewlens.plans import dashboard_jobs as jobs

    assert cli.find_job("sentiment_counts") is jobs.sentiment_counts
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")


def test_reports_are_queryable_as_views(spark, sf001):
    from reviewlens.plans import views

    names = views.register(spark, sf001, prefix="rl_")
    assert "rl_sentiment_counts" in names and "rl_review_records" in names
    via_sql = sorted(tuple(r) for r in spark.sql(
        "SELECT predicted_sentiment, total FROM rl_sentiment_counts WHERE total > 0").collect())
    direct = sorted(tuple(r) for r in dashboard_jobs.sentiment_counts(spark, sf001).where("total > 0").collect())
    assert via_sql == direct
    assert spark.sql("SELECT COUNT(*) FROM rl_review_records").first()[0] > 0
