"""Entity resolution for actor name variants and near-duplicate events."""
