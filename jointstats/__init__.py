"""Privacy-preserving analytics on Spark for two organisations with customers in common."""

__version__ = "0.1.0"
