"""Network analysis of the feeds: actor and country interactions, and event co-occurrence."""
