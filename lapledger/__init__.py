"""Load, validate and analyse motor-racing results with Apache Spark."""

from lapledger.session import build_session

__all__ = ["build_session"]
__version__ = "0.1.0"
