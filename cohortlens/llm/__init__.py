"""Text operators for preparing training corpora: filtering, near duplicates, tokens and packing."""
