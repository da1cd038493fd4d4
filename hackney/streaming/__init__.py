"""Structured Streaming jobs.

Stream jobs read folders of files as they arrive, keep their progress and state in a
checkpoint folder, and append results to file tables with exactly-once commits, so a
stopped job restarts where it left off without losing or repeating rows.
"""
