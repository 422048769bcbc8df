"""Composable DataFrame operators: each takes a DataFrame and column names and
returns a lazy DataFrame."""
