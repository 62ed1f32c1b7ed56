"""DataFrame-to-DataFrame steps: corpus filters, splits and samples, reports, features, metrics.

Operators take DataFrames and return DataFrames; they read no files and
name no paths, so they compose into any job.
"""
