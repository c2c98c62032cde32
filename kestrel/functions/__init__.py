"""Column builders: text, dates, rounding, bands and probability functions.

Each returns a ``Column`` built from Spark's own functions, so expressions
stay inside whole-stage code generation.
"""
