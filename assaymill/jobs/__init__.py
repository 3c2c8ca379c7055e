"""Batch jobs that read inputs, apply transformations, and write and validate the results.

Each job writes only to its own subdirectories under the given output directory.
"""
