"""Generic processing of raw records from all three device streams."""
