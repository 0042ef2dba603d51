"""Operational marts for hospital dashboards."""
