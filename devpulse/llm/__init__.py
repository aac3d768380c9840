"""Training-corpus operators: dedup, quality, mixing, packing, sharding, formatting, search and extraction."""
