"""Column expressions shared by batch plans and streaming services, so each concept is defined once."""
