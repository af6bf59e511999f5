"""Near-duplicate detection with bottom-k sketches of word shingles."""
