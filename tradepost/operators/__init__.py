"""DataFrame-to-DataFrame operators over listing tables."""
