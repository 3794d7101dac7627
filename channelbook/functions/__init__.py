"""Row-level Spark SQL expression builders.

Each function takes column names or Spark SQL expressions and returns a Spark SQL expression for use
in ``selectExpr``, ``where`` or ``expr``. They use only built-in functions, so they benefit from
code generation, and a rule set of any size can be passed to Spark in a single call.
"""
