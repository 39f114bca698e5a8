"""DataFrame-to-DataFrame jobs: parsing, keys, normalization, audits, reports, merges."""
