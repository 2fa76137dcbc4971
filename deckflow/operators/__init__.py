"""DataFrame operators: curation, link chains, term matching, ranking, bag differences,
connected components and sketches."""
