"""DataFrame-to-DataFrame operators: parsing, windows, running state and offsets."""
