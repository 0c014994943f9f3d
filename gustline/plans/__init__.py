"""The batch jobs.

Every job takes a session and the folder of the input tables, and returns its result as a DataFrame. A job
that writes also takes ``out_dir``; see ``Workspace``. Settings are keyword arguments.

Where plain SQL can state a job's result, the ``*_sql`` module beside it does so in DuckDB's dialect, and the
tests compare the two.
"""
