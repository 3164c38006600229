"""Schedulable jobs. Each takes its inputs and output paths and persists its results."""
