"""Jobs that prepare training text: search, filtering, deduplication, mixing, archives and tokens."""
