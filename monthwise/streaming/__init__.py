"""Structured Streaming jobs: ingesting export files as they land, keeping
the monthly rollup current, merging the change feed continuously and
counting feed traffic.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off without losing or repeating rows.
"""
