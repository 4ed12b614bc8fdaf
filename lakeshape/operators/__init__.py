"""Table operators built from DataFrame plans."""
