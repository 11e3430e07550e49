"""Structured Streaming jobs: the extract and the feeds read as streams,
with checkpointed progress so a stopped job resumes without losing or
repeating rows."""
