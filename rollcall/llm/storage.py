"""Intermediate tables in the cluster's shared folder."""

from rollcall.session import stored

__all__ = ["stored"]
