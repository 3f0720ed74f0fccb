"""Column expressions: text, number, time, JSON, CSV and cell codecs.

Every function here maps Columns to a Column built from Spark's own
expressions, so it runs inside the JVM (whole-stage code generation where
Spark supports it) and works unchanged on batch and streaming DataFrames.
"""
