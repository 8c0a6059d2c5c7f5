"""Debt-collection analytics on Spark.

Builds a daily customer master table from a roster of customers in collections and five activity feeds
(app logins, support tickets, payments, agent comments and automated calls). Also provides reports,
streaming tables and models based on the same feeds.
"""

__version__ = "0.1.0"
