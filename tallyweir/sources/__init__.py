"""Log and table readers, record codecs, offset handling and synthetic input data."""
