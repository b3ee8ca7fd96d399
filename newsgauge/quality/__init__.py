"""Data quality checks for loads, and audits that explain dropped or duplicated rows."""
