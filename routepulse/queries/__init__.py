"""Predefined jobs and reports that run on a directory of feed exports.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables use a new scratch
warehouse in the cluster's shared directory; ``data_dir`` is never modified. Pass a ``Warehouse``
as ``data_dir`` to report on the tables maintained by the refresh job.

The ``..._SQL`` constant after a function is an independent reference implementation in DuckDB SQL
and is not designed to scale. The tests compare the two results.
"""
