"""Column functions: hashing, defaults, dates, decodes and display formats.
All are built from Spark's own expressions, so they stay in generated code."""
