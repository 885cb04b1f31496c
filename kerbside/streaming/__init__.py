"""Structured Streaming jobs that keep stored tables up to date.

Every ``start_...`` function takes a streaming DataFrame and a directory for the job's checkpoint
and tables. Restarting a job on the same directory resumes it with exactly-once semantics. No job
uses a watermark, so late data is never dropped.

With a trigger ``interval``, such as ``"1 minute"``, a job runs until it is stopped. Without one, it
processes the available data and terminates.
"""
