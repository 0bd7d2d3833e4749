"""Intermediate tables on shared storage."""

from workforce.session import stored

__all__ = ["stored"]
