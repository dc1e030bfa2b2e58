"""Domain plans: silver cleaning, lookups, gold metrics, dashboard queries, quality checks."""
