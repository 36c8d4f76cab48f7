"""Column expressions for the business rules.

Each function takes column names or SQL expressions and returns a `Column` built from Spark's built-in
functions, avoiding Python UDFs.
"""
