"""Domain-agnostic DataFrame operators for entity-by-day panels, with no commune or pollution logic."""
