"""Table operators: word splitting, exact and fuzzy matching, mentions, sales reports, profiling, validation."""
