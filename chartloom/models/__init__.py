"""Predictive models, trained on earlier records and evaluated on later ones."""
