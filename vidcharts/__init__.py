"""Spark jobs for daily trending-video charts.

The library turns raw chart deliveries (CSV snapshot files, ranked TSV
exports, or tables already loaded from them) into engagement metrics,
leaderboards, channel reports and data-quality audits.  Every operator takes
and returns a Spark DataFrame, so operators compose with
``DataFrame.transform`` and the whole plan is left to Catalyst.
"""

__all__ = [
    "functions",
    "operators",
    "plans",
    "schemas",
    "session",
    "sinks",
    "sources",
    "streaming",
]
