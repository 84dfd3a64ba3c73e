"""The model build composed from operators, and ready-made jobs over a folder of tables."""
