"""Column expressions for text, similarity, geometry and identifiers."""
