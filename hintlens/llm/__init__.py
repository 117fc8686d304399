"""Text corpus preprocessing for language model training. No other library code depends on it.

Each operator has its own module, and ``queries`` applies them to a directory of tables.
"""
