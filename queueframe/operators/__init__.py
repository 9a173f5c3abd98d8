"""DataFrame-in, DataFrame-out operators over envelopes, acks, Kafka records and outboxes."""
