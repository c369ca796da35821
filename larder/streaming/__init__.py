"""Structured Streaming jobs that update tables incrementally as files arrive.

None of the jobs uses a watermark. Duplicates and corrections arrive months late, so any lateness threshold
would drop or double-count rows. Unbounded state is kept in warehouse tables, where each micro-batch reads
only what it needs, and only bounded state is kept in Spark's state store.
"""
