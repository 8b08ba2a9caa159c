"""DataFrame-to-DataFrame operators that compose with ``DataFrame.transform``."""
