"""Text processing jobs for documents and tokenised text (one token per row)."""
