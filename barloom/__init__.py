"""Trading signals from daily price bars on Apache Spark: ingest, features, training, serving and monitoring."""

from barloom.session import build_session
from barloom.settings import Settings, load_settings

__all__ = ["Settings", "build_session", "load_settings"]
