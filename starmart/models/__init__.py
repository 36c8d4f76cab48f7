"""Predictive models trained on the feeds. A model with a cutoff date is trained only on data before that date."""
