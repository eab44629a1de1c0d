"""Reusable DataFrame operators: ordered shifts, trailing windows, ids, merges, top-1."""
