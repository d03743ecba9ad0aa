"""Predefined reports and jobs over a directory of input tables.

Every public function in these modules takes `(spark, data_dir)` and returns a DataFrame. Additional
arguments select the meter, currency, date and so on. Jobs that write accept an `output` directory,
which defaults to a new one under the cluster's shared directory. Input tables are never modified.
"""
