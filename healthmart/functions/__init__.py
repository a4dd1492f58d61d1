"""Column expressions: parsing, normalisation, classification and ratios.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it runs inside whole-stage code generation with no Python in
the hot path.
"""
