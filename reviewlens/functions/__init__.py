"""Column expressions: text cleaners, entity decoding, labels and class names, payload parsing.

Everything here maps a column to a column (or adds one parsed column), so it
applies unchanged to batch and streaming DataFrames.
"""
