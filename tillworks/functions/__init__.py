"""Column expressions shared by the operators.

Long expressions are built as Spark SQL strings by functions whose names end in ``_sql``.
A SQL string takes one JVM call, whereas every ``Column`` operation takes about a dozen. Across
the columns of a feed, and repeated in every streaming micro-batch, that adds up to seconds.
"""
