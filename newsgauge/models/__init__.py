"""Statistical models. Predictive ones train on data before a cutoff date and score later data."""
