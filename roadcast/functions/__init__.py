"""Column functions (dates, measures, geometry) and keyed random draws."""
