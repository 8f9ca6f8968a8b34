"""The warehouse's four layers (raw, intermediate, star schema, marts) and the steps that load them."""
