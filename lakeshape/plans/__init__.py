"""Jobs: one function per query, taking (spark, root of the input tables)."""
