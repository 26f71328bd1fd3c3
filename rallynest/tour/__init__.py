"""World tour analytics across multiple seasons, built from player profiles, a tournament calendar and a result feed."""
