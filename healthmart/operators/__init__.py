"""Table operators: cleaning, keep-last deduplication, surrogate keys,
upserts, fact resolution and quality checks."""
