"""Operators for preparing and searching large text, page and vector collections."""
