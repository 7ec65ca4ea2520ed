"""Lake layout and utilities for writing, reading, registering and maintaining dated snapshots."""
