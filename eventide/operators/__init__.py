"""Reusable DataFrame operators: running aggregates, windows, matching, redistribution, combining, task-aware user code."""
