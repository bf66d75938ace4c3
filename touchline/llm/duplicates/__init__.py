"""Near-duplicate detection with a MinHash LSH forest, verified against full shingle sets."""
