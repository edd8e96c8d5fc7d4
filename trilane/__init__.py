"""Air, road and ship traffic analytics on Apache Spark."""

from trilane.session import build_session

__all__ = ["build_session"]
__version__ = "0.1.0"
