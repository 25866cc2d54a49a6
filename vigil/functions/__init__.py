"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation.
"""
from vigil.functions.network import ip_origin, strip_space
from vigil.functions.text import failed_status, utf8_length

__all__ = [
    "failed_status",
    "ip_origin",
    "strip_space",
    "utf8_length",
]
