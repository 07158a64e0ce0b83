"""Batch jobs, composed from the operators.

Each takes a session and the folder of the input tables, and returns its main result. Jobs that also store tables
take ``output_dir``; without one they write to a new folder in the cluster's shared storage.

A module ``<topic>_sql`` restates the results of ``<topic>`` as plain DuckDB SQL, which the tests compare them with.
"""
