"""Pipeline jobs that read from a source, compose operators and maintain lake tables."""
