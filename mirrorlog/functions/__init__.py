"""Column-level building blocks: envelope decoding, wire codecs, orders, types."""
