"""Storage and file layouts for keyed tables, and parsers for raw input lines."""
