"""Scalar SQL expression builders.

Each function takes and returns Spark SQL strings, for use in ``selectExpr``, ``where`` and ``expr``. Most
expressions are repeated for every measure, and a string needs only one JVM call, whereas a ``Column``
expression tree needs several per node.
"""
