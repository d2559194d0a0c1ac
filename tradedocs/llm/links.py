"""Connected groups of linked rows."""

from tradedocs.operators.links import connected

__all__ = ["connected"]
