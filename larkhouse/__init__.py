"""Lakehouse jobs and analytics for fleets of acoustic wildlife recorders, built on PySpark."""

from larkhouse.rules import Rules
from larkhouse.session import build_session

__all__ = ["Rules", "build_session"]
