"""Reusable DataFrame operators: keys and ids, joins, constraint checks,
mutations, position changes, access policy and snapshot comparison."""
