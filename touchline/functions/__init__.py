"""Column expressions that use only Spark built-in functions, so they run inside the JVM.

Arguments are column names or SQL expressions. Each function passes Spark a single SQL string,
which is much faster to plan than an expression built from chained Python calls.
"""
