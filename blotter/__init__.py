"""Spark jobs for a trade and credit event platform: publish, validate, enrich, store and report."""

from blotter.session import build_session

__all__ = ["build_session"]
