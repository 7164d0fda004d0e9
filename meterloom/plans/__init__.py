"""Named queries that run the operators, jobs and streams against the tables in a data directory.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Those that
write output also take an ``output_dir``, which defaults to a new directory under the shared directory.
"""
