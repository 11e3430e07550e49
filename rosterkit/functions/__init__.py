"""Column functions: each takes and returns a Spark ``Column`` built from
built-in expressions, so everything stays inside whole-stage code generation."""

from rosterkit.functions.dates import open_ended, parse_padded_date, status_label
from rosterkit.functions.text import correct_values, null_tokens, ordinal_rank, trim_spaces

__all__ = [
    "correct_values",
    "null_tokens",
    "open_ended",
    "ordinal_rank",
    "parse_padded_date",
    "status_label",
    "trim_spaces",
]
