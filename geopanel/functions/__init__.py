"""Column expressions: text cleaning, time parsing and planar geometry.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside the JVM with no Python round trip per row.
"""
