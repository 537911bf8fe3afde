"""Streaming jobs, per-key state and window operators; runner and result tables that merge."""
