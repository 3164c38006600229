"""Column expressions, all of which run in the JVM. Arguments are column names or SQL expressions.

Expressions here and in the operators are written as SQL strings: PySpark sends a string to the JVM
in one call, whereas each ``Column`` operator takes several, adding seconds to building a wide plan.
"""
