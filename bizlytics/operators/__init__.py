"""Reusable DataFrame operators; each returns a lazy DataFrame and runs on built-in expressions."""
