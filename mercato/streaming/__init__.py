"""Streaming forms of the stateless jobs: news labelling and article scoring read a
growing table and append to a sink with recorded progress."""
