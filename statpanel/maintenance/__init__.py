"""Jobs that apply data revisions to stored panels and query revision history."""
