"""Schema-agnostic DataFrame operators.

Aggregations take a ``by`` list of grouping columns, so the same operator works over a whole table,
per split or per product.
"""
