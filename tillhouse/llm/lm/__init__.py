"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996)."""
