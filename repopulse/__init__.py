"""repopulse: repository-activity analytics on Spark.

Turns landed records of repository-statistics fetches (commits, issues, pull requests,
views, clones, referrers) into metric histories kept with a keyed last-write-wins
upsert, in batch or with Structured Streaming, and into chart-ready report tables.
"""

__version__ = "0.1.0"
