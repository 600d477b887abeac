"""Structured Streaming jobs that update their results incrementally.

Late data is never dropped, and results are independent of arrival order, batch boundaries and
restarts. Each builder function returns a `Stream`, which can run continuously or process all
available data and stop; the corresponding jobs do the latter.
"""
