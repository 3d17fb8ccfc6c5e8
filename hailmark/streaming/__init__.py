"""Streaming jobs that incrementally update tables as files arrive.

Each job processes the available files and exits; rerunning it resumes from the checkpoint. Files
can arrive months late and timestamps can be years off, so there is no watermark and no rows are
dropped. Results are independent of arrival order, micro-batch boundaries and restarts.
"""
