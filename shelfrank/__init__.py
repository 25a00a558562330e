"""Purchase analytics and product recommendations on Apache Spark."""

from shelfrank.settings import (
    CLOSED_LOG,
    MAIN_SPLIT,
    SHORT_SPLIT,
    AlsParams,
    Rules,
    Split,
)

__all__ = ["CLOSED_LOG", "MAIN_SPLIT", "SHORT_SPLIT", "AlsParams", "Rules", "Split"]
