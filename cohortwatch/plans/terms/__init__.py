"""Dictionary recoding and co-occurrence analysis of coded terms."""
