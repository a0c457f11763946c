"""Structured Streaming jobs that update billing tables incrementally as files arrive.

Each job processes the available data in micro-batches and returns its table. A restart with the
same ``output`` processes only new data, so jobs can run on a schedule. Set ``every`` to a trigger
interval such as ``"5 minutes"`` to keep a job running instead. No job sets a watermark, because
late-arriving invoices must never be dropped.
"""
