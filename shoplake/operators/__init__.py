"""DataFrame -> DataFrame operators: cleaning, history, star schema, measures."""
