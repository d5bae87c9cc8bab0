"""Whole-table operators: decode and audit payloads, tables from changelogs, joins with keyed tables, windows, running totals and folds."""
