"""A Spark lakehouse that builds tested data marts from landing files of taxi meter records."""

__version__ = "0.1.0"
