"""Native column expressions.

Most take and return a ``Column``. Those named ``*_sql`` take and return SQL strings: they nest deeply or
apply to every field of a wide schema, and one parsed expression is far cheaper to build than
thousands of ``Column`` calls.
"""
