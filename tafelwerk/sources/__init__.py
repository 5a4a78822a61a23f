"""Reading and writing tables."""
from tafelwerk.sources.tables import read_table

__all__ = ["read_table"]
