"""Call attribution and lead billing on Apache Spark."""

from ringledger.session import build_session
from ringledger.sources.feeds import Feeds
from ringledger.storage.warehouse import Warehouse

__all__ = ["Feeds", "Warehouse", "build_session"]
