"""Cohort selection and point-in-time queries on patient records."""
