"""Models trained on warehouse data. Predictive models are evaluated on held-out data."""
