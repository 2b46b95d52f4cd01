"""Batch jobs. Each takes ``(spark, data_dir)``, reads the tables there and returns its result.

Jobs that also write tables take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. They fail if an output table already exists, unless their purpose is to
update that table. The files in ``sql`` contain the equivalent queries in plain SQL.
"""
