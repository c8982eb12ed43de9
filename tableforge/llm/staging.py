"""Intermediate tables in the shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from tableforge.session import staged

__all__ = ["staged"]
