"""Column expressions over message envelopes: encoding, parsing and decoding bodies."""
