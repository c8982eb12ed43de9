"""Column expressions: keyed random draws, EAN-13 barcodes and text match forms."""
