"""DataFrame operators: coercion, repair, validation, summaries, ordering, profiling."""
