"""Model recipes, the training job, and one table-level job per report or step.

Each ``*_jobs`` module holds jobs of the form ``job(spark, tables_folder)``
returning a DataFrame, with the SQL that states the same result beside the
jobs that have one.
"""
