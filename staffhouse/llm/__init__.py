"""Text preprocessing for language model training: filtering, deduplication, mixing, formatting and tokenization."""
