"""Structured Streaming jobs that update stored tables with exactly-once semantics, without dropping late data.

Each function takes any streaming DataFrame and returns a ``DataStreamWriter``; choose a trigger and start
it. A job restarted on the same store resumes from its checkpoint.
"""
