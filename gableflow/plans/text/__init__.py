"""Word frequencies of text files and document collections."""
