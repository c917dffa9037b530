"""Column-level rules (text, prices, times) and the page reader."""
