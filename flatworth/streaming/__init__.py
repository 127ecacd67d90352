"""Streaming jobs, built from the same transformations as their batch counterparts.

Each `start_*` function returns a running query. Each `stream_*` job processes all available files
and returns the result. Rerunning it with the same `out_dir` resumes from its checkpoint.
"""
