"""Structured Streaming jobs over the live feeds.

Each job takes streaming DataFrames from any replayable source and returns the started query. Events
may be days late, duplicated or conflicting. To keep results both up to date and exact, the jobs
store their state in versioned tables, to which each micro-batch only appends.
"""
