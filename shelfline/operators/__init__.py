"""Table-level operators: staging, dimensions, facts, marts, analyses, checks, history."""
