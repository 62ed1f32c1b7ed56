"""The review tables and dashboard reports as temporary SQL views.

``register(spark, base)`` makes the four review tables and every dashboard
and history report queryable with ``spark.sql``.  Views are lazy plans, so
registering costs nothing until a view is queried, and a query over a view
is optimized together with the report it wraps (pruning and pushdown reach
the Parquet scans).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reviewlens import tables
from reviewlens.operators import dashboard, history, metrics

REPORTS = {
    "sentiment_counts": lambda log, legacy: dashboard.sentiment_counts(log),
    "sentiment_kpis": lambda log, legacy: dashboard.sentiment_kpis(log),
    "daily_volume": lambda log, legacy: dashboard.daily_volume(log),
    "rating_distribution": lambda log, legacy: dashboard.rating_distribution(log),
    "sentiment_breakdown": lambda log, legacy: dashboard.sentiment_breakdown(log),
    "recent_reviews": lambda log, legacy: dashboard.recent_reviews(log),
    "latest_reviews": lambda log, legacy: dashboard.latest_reviews(log),
    "confusion_counts": lambda log, legacy: metrics.confusion_counts(log),
    "history": lambda log, legacy: history.history(legacy),
    "closed_class_counts": lambda log, legacy: history.closed_class_counts(legacy),
    "volume_by_date": lambda log, legacy: history.volume_by_date(legacy),
    "product_scores": lambda log, legacy: history.product_scores(legacy),
    "stored_sentiment_breakdown": lambda log, legacy: history.stored_sentiment_breakdown(legacy),
}


def register(spark: SparkSession, base: str, prefix: str = "") -> list[str]:
    """Registers the tables and reports as temporary views; returns the view names."""
    names = []
    for name in tables.SCHEMAS:
        getattr(tables, name)(spark, base).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    log, legacy = tables.sentiment_log(spark, base), tables.legacy_predictions(spark, base)
    for name, build in REPORTS.items():
        build(log, legacy).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
