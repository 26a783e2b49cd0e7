"""Structured Streaming jobs.

Each job processes all available input and then returns, so it can be run by any scheduler. Progress is checkpointed in
OUTPUT/_checkpoint, so restarting after a stop or crash neither loses nor duplicates output.
"""
