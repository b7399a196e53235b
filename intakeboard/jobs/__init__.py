"""Batch jobs that store tables under a destination folder and return what they stored.

Every job can be run again, or resumed after a failure. Without a destination a job is a trial run: its tables go to
the session's scratch space and last until the application ends.
"""
