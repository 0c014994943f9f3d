"""DataFrame-to-DataFrame transformations.

Operators are independent of jobs and their directories. Most are lazy; the few whose query plan would scan
the input several times first materialize it in the cluster's shared directory.
"""
