"""Expression builders for strings, arrays and small graphs, using only Spark built-in functions.

The functions take and return Spark SQL strings, for use with ``selectExpr`` or ``F.expr``. This lets them nest
inside SQL lambdas, and sends a whole expression to the JVM in one call rather than one per operator.
"""
