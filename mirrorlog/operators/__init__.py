"""Operators over decoded change events: routing, filters, merges, reports."""
