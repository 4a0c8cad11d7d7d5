"""Structured Streaming jobs.

Each job is a ``StreamJob`` that either processes the available input once (``drain``) or runs until
shutdown (``follow``), and resumes from its checkpoint without data loss or duplicates. The query
functions in this package process all available input and then return the job's output.
"""
