"""Text corpus preprocessing for language model training.

Operators select only the columns they need, so extra input columns never cause name collisions.
They process texts of any length without truncation and return no rows for empty input. No other
part of the library imports this package.
"""
