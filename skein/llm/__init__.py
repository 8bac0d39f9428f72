"""Training-data preparation: quality, duplicates, formatting, tokenisation, packing and search."""
