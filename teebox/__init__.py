"""teebox: pick-six golf pool analytics on Apache Spark.

Every job is a function from DataFrames to a DataFrame. Tables are keyed by
``tournament_id`` so one job scores any number of pools at once.
"""

from teebox.rules import Rules

__all__ = ["Rules"]
