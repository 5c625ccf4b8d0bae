"""Jobs that read inputs, apply operators and models, and write outputs."""
