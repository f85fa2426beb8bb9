"""End-to-end jobs that read, transform and write the layer tables."""
