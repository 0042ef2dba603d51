"""Analytic tables over the relational health records."""
