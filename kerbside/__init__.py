"""PySpark reporting, graph analytics, streaming and modelling for ride-hailing trips."""

__version__ = "0.1.0"
