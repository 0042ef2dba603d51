"""Analysis of patient care pathways and clinical code usage."""
