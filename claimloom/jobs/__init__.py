"""Batch jobs that publish tables: loads, builds, merges and refreshes.

Each job takes an ``output_dir`` for its :class:`~claimloom.sources.store.TableStore`. If omitted,
the job writes to a new directory under ``spark.checkpoint.dir``.
"""
