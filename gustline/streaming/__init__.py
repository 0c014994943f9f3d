"""Structured Streaming jobs.

Late data must never be dropped, so the jobs keep long-lived state in stores partitioned by hour, and each micro-batch
reads only the affected hours. Spark's state store holds only bounded state, or state that a watermark can evict
because it is also persisted in the stores. Writes are keyed by batch ID, so replaying a micro-batch after a failure
overwrites the previous attempt.

By default, a job processes all available files and then returns its result; see ``Pace``. When rerun with the same
``out_dir``, it resumes from its checkpoint and processes only new files.
"""
