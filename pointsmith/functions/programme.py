"""Loyalty programme reference data: platforms, source systems and product categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

# The platforms that a customer can connect, and the systems that post transactions.
PLATFORMS = ("twitch", "youtube", "email", "bluesky", "instagram")
SOURCE_SYSTEMS = ("twitch", "cursos")

PLATFORM_FLAGS = tuple(f"fl_{platform}" for platform in PLATFORMS)

# Product categories with special business meaning.
ITEM_CATEGORY_PREFIX = "item_"
ATTENDANCE_CATEGORY = "assiduidade"
WINBACK_CATEGORY = "retorno"


def is_item() -> Column:
    """Check whether ``category`` denotes a game item, which customers redeem points for."""
    return col("category").startswith(ITEM_CATEGORY_PREFIX)


def normalise_platform_flags() -> list[Column]:
    """Normalise each platform flag to 0 or 1. Any value other than 1, including null, becomes 0."""
    return [col(flag).eqNullSafe(1).cast("int").alias(flag) for flag in PLATFORM_FLAGS]
