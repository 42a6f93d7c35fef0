"""cardmart: a Spark-native warehouse and analytics library for the history of
sports events and their match cards.

The library turns stored wiki pages into raw string tables, parses those
strings into a checked star schema (events, matches, participants), and
answers questions about careers, leaderboards, attendance, match-type
debuts and duration trends.  Every job is a plain function over Spark
DataFrames and Columns, so Catalyst plans the work and it scales with
the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
