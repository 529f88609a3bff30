"""Spark batch and streaming jobs that join weather readings to hotels by geohash."""

from staycast.session import build_session, configure

__all__ = ["build_session", "configure"]
