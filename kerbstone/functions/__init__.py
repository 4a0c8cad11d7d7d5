"""Functions that build column expressions without triggering a shuffle or an action."""
