"""Compositions of operators: one fleet's tables, products and reports."""
