"""Scalar expressions composed entirely of Spark built-in functions.

Each helper takes and returns Spark SQL strings for ``selectExpr``, ``where`` or ``F.expr``. Most are applied
to every feature of a table, and parsing a string takes one JVM call, whereas building the equivalent tree of
``Column`` objects takes dozens.

Logic that needs more than one or two operations per feature is written as a loop over an array. Unrolling it
generates Java methods larger than 8,000 bytes, which the JVM never JIT-compiles.
"""
