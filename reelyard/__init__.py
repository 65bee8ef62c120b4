"""Spark jobs that build tables, exports, reports and models from movie and rating files in a data lake."""

from reelyard.lake import Lake

__all__ = ["Lake"]
