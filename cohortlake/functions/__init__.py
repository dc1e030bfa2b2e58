"""Column expressions: text cleaning, integer parsing, outcome events and buckets."""
