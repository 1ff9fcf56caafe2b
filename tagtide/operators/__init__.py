"""DataFrame operators. Each takes and returns DataFrames and adds no actions,
except where a docstring says it reads a small, size-checked request table."""
