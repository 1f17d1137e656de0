"""shoplake: retail analytics on Apache Spark.

Operational extracts (customers, inventory, orders, order lines, payments,
returns) and a raw event feed become bronze and silver tables, a star schema,
reporting views, business measures, monitoring tables and live KPIs/alerts.
Everything is expressed with the DataFrame API so that Catalyst and adaptive
execution plan the work; see README.md for the job catalogue.
"""

__version__ = "0.1.0"
