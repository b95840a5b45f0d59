"""Inputs: the change feed, the declared catalog, base tables and change tables."""
