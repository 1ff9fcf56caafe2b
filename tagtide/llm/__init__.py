"""Operators for preparing language-model training text.

The rest of the library does not depend on this subpackage.
"""
