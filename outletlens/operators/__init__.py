"""DataFrame operators: extraction, capture selection, cleaning, geography, seeds, history."""
