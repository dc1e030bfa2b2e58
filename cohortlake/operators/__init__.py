"""Generic DataFrame operators: projection, filters, dedupe, joins, rates, order, sketches, checks."""
