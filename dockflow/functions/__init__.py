"""Column-level helpers: calendar parts, seasons, labels, hours and text cleaning."""
