"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls. They read the tables under
their declared schemas, run one operator (or a chain of them) and return the
result; jobs that publish tables also write them under the shared folder.
"""
