"""Predefined analyses of a dataset directory (see :mod:`tallyworks.sources.dataset`).

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that also write files accept an
``output`` path, which defaults to a scratch directory that exists for the lifetime of the application.

The ``*_sql`` modules provide DuckDB SQL reference queries for plans with exact results. The tests compare the two.
"""
