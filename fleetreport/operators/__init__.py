"""Report operators: each takes the table bundle and returns a lazy DataFrame."""
