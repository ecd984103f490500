"""Structured Streaming jobs that process an input table's files as they arrive.

Corrections arrive weeks late, so no job uses a watermark, and results are independent of arrival
order and micro-batch boundaries. By default a job processes all available files, ``files_per_batch``
at a time, and returns its output table. If ``every`` is set to a trigger interval such as
'5 minutes', it keeps running instead. Given the same ``output_dir``, it resumes from its checkpoint.
"""
