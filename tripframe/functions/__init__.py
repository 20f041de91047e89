"""Column expressions: capture times, geodesy, WKT text and planar region tests."""
