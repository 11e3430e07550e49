"""rosterkit: workforce-records engine built on Spark DataFrames.

It lands a flat, dirty employee extract, cleans it, normalises it into four
lookups, an employee table and an effective-dated job history, checks keys,
references and value limits, applies bulk edits and change feeds, reports on
the model, and publishes per-role datasets that leave out restricted columns.
"""

__all__ = ["spec", "session"]
