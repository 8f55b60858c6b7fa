"""Table readers, log decoding and publishing, and the raw archive."""
