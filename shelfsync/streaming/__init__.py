"""Structured Streaming jobs: change feed, sync triggers, debounced bursts,
continuous request intake and the continuous sync.

Every query takes its own checkpoint folder and resumes from it after a stop.
"""
