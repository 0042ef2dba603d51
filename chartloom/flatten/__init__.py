"""Flatten nested FHIR resources into relational tables."""
