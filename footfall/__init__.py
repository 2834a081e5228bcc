"""Usage analytics for static assets in an object store, on Apache Spark."""

from footfall.settings import Settings

__all__ = ["Settings"]
