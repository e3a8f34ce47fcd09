"""DataFrame operators, which compose with ``DataFrame.transform``."""
