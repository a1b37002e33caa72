"""DataFrame operators: merges, samples, running totals, curves, metrics, vocabularies, lemmas."""
