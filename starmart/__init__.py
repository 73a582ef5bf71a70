"""starmart: a star-schema warehouse for exam results, built on Spark DataFrames.

The package reads raw feed files, validates them file by file, maintains a
calendar dimension, Type 1 school and course dimensions, a Type 2 student
history, an insert-only grade fact table, integrity checks and seven reports.
Every step is a set-based Spark plan; nothing is looped over rows on the
driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
