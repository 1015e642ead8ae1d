"""Batch jobs that read input paths, apply operators and publish tables under an output folder.

Each job returns its main table, read back from storage, and is safe to rerun.
"""
