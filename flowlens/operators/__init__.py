"""DataFrame operators: each takes and returns a DataFrame and composes with ``transform``."""
