"""The corpus operators' way to make this package importable in Python workers."""

from basketlink.functions.workers import ship_package

__all__ = ["ship_package"]
