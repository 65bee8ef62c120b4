"""Reusable DataFrame transformations shared by flows, reports, streams and models."""
