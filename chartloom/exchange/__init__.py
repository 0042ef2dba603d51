"""Export tables to FHIR R4 for exchange with other systems."""
