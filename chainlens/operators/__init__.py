"""Reusable DataFrame operators: ownership join, ranking with running totals, latest
version per key, trailing windows, calendar spines, as-of lookups and graph components."""
