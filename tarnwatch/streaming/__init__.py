"""Resumable jobs that update tables incrementally as files or loads arrive.

The output directory holds both the tables and the checkpoints, so a run with the same directory
resumes from the previous one.
"""
