"""Structured Streaming jobs over the live feeds and the uploads.

Each job takes ``(spark, data_dir, output_dir, state_dir, trigger)``. By default it processes all
available data, stops and returns its current result; restarted with the same directories, it
resumes where it left off. With a ``trigger`` such as ``{"processingTime": "1 minute"}`` it keeps
running. If only ``state_dir`` is given, the output is written there as well. Jobs that keep state
per launch also take ``lateness``, the time after which an idle launch's state is evicted.

Spark's file source requires a directory unless its path is a glob pattern. The jobs wrap each
table name in braces to make it a glob, so that a table can also be a single file.
"""
