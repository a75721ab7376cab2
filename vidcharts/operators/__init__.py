"""DataFrame operators: each takes and returns a DataFrame and never collects."""
