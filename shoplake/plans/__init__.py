"""Runnable jobs: each reads the extracts in a folder and returns a result.

Every public job function takes ``(spark, data_dir, **parameters)``.
"""
