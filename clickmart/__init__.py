"""clickmart: last-paid-click marketing attribution and dashboard reports on Spark.

From web sessions, CRM leads and two ad platforms' daily spend, the library
credits each lead to the visitor's last paid visit, builds a daily campaign
mart and derives traffic, funnel, spend, revenue, unit-cost, ROI and
time-to-purchase reports, all as lazy DataFrame operators.
"""

__version__ = "0.1.0"
