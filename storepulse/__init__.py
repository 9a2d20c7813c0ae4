"""storepulse: app-store review analytics on Spark.

Lands crawled app listings and review lines, cleans them into typed tables,
and computes per-app and per-day review KPIs, leaderboards and the rows
behind a dashboard, all as DataFrame jobs built from Spark's own functions.
"""

__version__ = "0.1.0"
