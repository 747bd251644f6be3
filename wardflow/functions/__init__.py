"""Column builders shared by batch and streaming operators; all stay inside Catalyst."""
