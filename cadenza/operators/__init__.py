"""Reusable DataFrame operators: quality checks, top-k, baskets and sketches."""
