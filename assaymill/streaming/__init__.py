"""Structured Streaming jobs that update a table as rows or files arrive.

Results are independent of arrival order, micro-batch boundaries and restarts. The jobs use no
watermarks because late data must never be dropped.
"""
