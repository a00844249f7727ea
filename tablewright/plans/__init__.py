"""Table builders, loads and queries.

Each module has pure DataFrame functions (inputs in, result out) and, at the
bottom, jobs taking ``(spark, root)`` that read the raw tables from ``root`` and
run one query end to end.
"""
