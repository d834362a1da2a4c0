"""Text corpus operators: identification, cleaning, deduplication, mixing, tokens."""
