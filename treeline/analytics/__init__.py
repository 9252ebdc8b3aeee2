"""Tree register analytics: species composition, sizes, spelling variants and sketches."""
