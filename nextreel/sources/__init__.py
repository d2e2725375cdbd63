"""Input tables, versioned outputs and shared scratch space."""
