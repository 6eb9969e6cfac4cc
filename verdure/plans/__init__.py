"""Jobs: each reads the tables under a data folder and runs one stage or query.

Every job is a function ``(spark, root) -> DataFrame`` with the stage's default
parameters; the operators underneath take DataFrames and parameters directly.
"""
