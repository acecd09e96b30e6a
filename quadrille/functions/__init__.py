"""Row-level expressions: predicates, measurements and text formatting."""
