"""civiclake: a Spark lakehouse for citizen-service tickets.

Raw JSON event lines become validated bronze events, a curated silver ticket
snapshot with its messages, status history and predictions, eight daily gold KPI
tables, and the dashboard queries served from them. Every step is a
DataFrame -> DataFrame function so that Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
