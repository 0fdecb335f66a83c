"""Writers of the stored text forms."""
