"""DataFrame-to-DataFrame operators: cleaning, profiling, sales, customer and review metrics,
dashboard tables, sellers, geography, sketches and models."""
