"""Readers for landed tables, API responses, scraped pages and CSV drops."""
