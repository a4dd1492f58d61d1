"""Plans: the warehouse loads, the star model and the reports built on it."""
