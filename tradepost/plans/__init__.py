"""End-to-end jobs of the scrape flows."""
