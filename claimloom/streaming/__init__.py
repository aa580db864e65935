"""Structured Streaming jobs that incrementally update tables as new input files arrive.

A correction can arrive arbitrarily late, so no job uses a watermark. Results match the batch
datasets regardless of input order, micro-batch boundaries or interruptions. Rerun a job with the
same ``output_dir`` to resume it.
"""
