"""Column expressions: time parsing, ages, the shift calendar, ranges, bins and labels.

Each helper returns a ``Column`` built from native Spark functions, so it stays
inside whole-stage code generation wherever it is used.
"""
