"""Composed jobs: cleaning, the model load, reports, searches, edits,
incremental merges and the per-role publishing of datasets."""
